"""Structured Streaming jobs that incrementally update stored tables.

Each ``maintain_*`` function takes a streaming DataFrame and returns a writer, to be started with
the trigger of your choice. Each ``stream_*`` job backfills the same tables from an archive.
"""
