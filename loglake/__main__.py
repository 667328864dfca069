"""``python -m loglake <job> ...`` runs one of the lake's jobs."""

from loglake.jobs.cli import main

main()
