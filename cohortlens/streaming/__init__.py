"""Structured Streaming jobs that incrementally update tables as pages and activity arrive.

Solves can arrive years late, so no job sets a watermark or drops late data. Each job stores its checkpoint and
tables in one directory and resumes from the checkpoint when restarted on that directory.

Aggregates that grow with the number of accounts use Spark's state store, and each micro-batch upserts the changed rows.
Aggregates bounded by calendar periods are accumulated directly in their table, avoiding a state store per partition.
"""
