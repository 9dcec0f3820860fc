"""Structured Streaming counterparts of the batch jobs.

Each stream runs ``foreachBatch`` over the batch operators and keeps all of its state in
partitioned Parquet tables. A micro-batch recomputes only the observation-date partitions it
touches: the next state of those partitions is written to a scratch table and then published with
dynamic partition overwrite. Because every state merge is an order statistic (min or max over an
apply order), the final tables do not depend on arrival order or micro-batch sizes, and replaying
an epoch after a restart rewrites the same partitions with the same contents.
"""
