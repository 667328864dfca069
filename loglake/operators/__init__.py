"""DataFrame-to-DataFrame operators; each works on tables and streams alike."""
