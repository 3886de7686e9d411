"""Structured Streaming versions of the incremental jobs.

Inputs arrive as a file stream; every sink is either Spark's exactly-once
file sink or a ``foreachBatch`` writer whose output for a micro-batch is
keyed by the batch id, so replaying a batch after a restart overwrites its
own output instead of adding to it.  No watermark is set: plays may arrive
any number of days late and are never dropped.
"""
