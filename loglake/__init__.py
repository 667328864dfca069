"""Spark-native analytics for web access logs.

A log line is ``time,ip,agent``. The package lands those lines from a message
topic into a JSON Lines landing table, counts hits by address, agent and day in
batch and over watermarked event-time windows, keeps a transactional log table
current, compacts small files, and reports on data quality and on the health of
the streaming checkpoints.  Every job is expressed with the DataFrame and
Structured Streaming APIs, so Catalyst plans it and Spark distributes it.
"""

__version__ = "0.1.0"
