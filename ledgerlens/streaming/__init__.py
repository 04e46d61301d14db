"""Structured Streaming versions of the rollups.

Each job reads an export folder as a file stream, keeps its running
aggregates in the streaming state store, and upserts the changed keys of
every micro-batch into a written result table.  Progress lives in a
checkpoint under the cluster's ``spark.checkpoint.dir``, so a stopped job
restarts where it left off; because every batch writes full current values
per key, replaying a batch after a failure changes nothing.
"""
