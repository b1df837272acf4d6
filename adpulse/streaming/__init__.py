"""Structured Streaming forms of the jobs.

Every job runs its per-micro-batch work in ``foreachBatch`` and writes each
output to a table partitioned by the micro-batch id with dynamic partition
overwrite.  A micro-batch replayed after a failure rewrites exactly its own
partitions, so replays change nothing; readers of state take only
partitions of earlier micro-batches.
"""
