"""scdlake: change-data-capture analytics on Spark.

Change events of a document database land as newline-delimited JSON in minute
folders.  This package loads them into an append-only event log (bronze),
rebuilds each record's history as a type-2 slowly changing dimension (silver),
publishes a reduced table without direct identifiers (gold), and answers
report, data-quality and operational questions over those layers, in batch and
with Structured Streaming.

Sub-packages:

* ``functions`` - column expressions (event times, e-mail domains, age groups,
  folder minutes).
* ``sources`` - the landing zone, minute-folder scans and table sinks.
* ``operators`` - DataFrame -> DataFrame building blocks: envelope
  normalisation, payload flattening, history, privacy reduction, reports,
  data-quality checks, run replay, state merges, approximate answers.
* ``plans`` - named jobs that read the input tables and compose operators.
* ``streaming`` - Structured Streaming ingestion and refresh.
"""

__version__ = "0.1.0"
