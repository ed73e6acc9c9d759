"""Named jobs: each reads the input tables under a folder and composes
operators into one DataFrame.  Every job takes ``(spark, root)`` first, where
``root`` holds the tables ``change_lines``, ``cdc_log`` and ``ingest_runs``."""
