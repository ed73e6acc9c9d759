"""Structured Streaming over the landing zone.

New files under the landing root are picked up by Spark's file source (glob
over minute folders), read whole and split into lines so every line keeps its
exact position.  Each micro-batch is handled in ``foreachBatch`` and written
to a folder named after its batch id with ``overwrite``: a batch replayed
after a failure replaces its own rows, so the log never holds an event twice.
There is no watermark: late events are never dropped, and history is rebuilt
from the whole log.
"""
