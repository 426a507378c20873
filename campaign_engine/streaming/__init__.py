"""Structured Streaming versions of the jobs whose results must stay up to date.

Warehouse rows can arrive months late and none may be dropped, so there is no watermark and state
is never evicted. State is therefore kept in Parquet tables rather than in Spark's state store:
they are compressed, columnar, and far cheaper per row. Every write is keyed by the micro-batch
id, which makes batch retries idempotent.
"""
