"""Structured Streaming jobs over arriving export files.

Export files land in a folder, one file per export, and are read by Spark's
file stream source in modification-time order, a bounded number of files
per micro-batch.  Progress (which files each batch held) lives in the
query's checkpoint, so a restart resumes where the last committed batch
ended.  Sinks are idempotent per batch id, which makes a replayed batch
harmless: together they give exactly-once results.
"""
