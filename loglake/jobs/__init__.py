"""Scheduled jobs of the lake: batch metrics, compaction, table appends.

Each job is a function a scheduler can call every minute; ``python -m
loglake.jobs.cli`` exposes them on the command line.
"""
