"""Incremental ingest with Structured Streaming.

Every job keeps its progress in a streaming checkpoint and writes each
micro-batch to a folder named by the batch id, replacing that folder when a
batch is replayed after a failure, so a restart neither loses nor doubles rows.
"""
