"""Structured Streaming jobs over the calls table and the CSV feed.

All jobs keep their progress in a checkpoint folder and write each
micro-batch idempotently (the file sink's commit log, or a folder per batch
id that a replay overwrites), so stopping and restarting a job neither
loses nor repeats rows.  ``run_until_drained`` runs a query with the
``availableNow`` trigger: it processes everything present, then stops.
"""
