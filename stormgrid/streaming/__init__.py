"""Structured Streaming versions of the daily rollups.

Each stream keeps its aggregation state in Spark's state store (no watermark, so no late
row is ever dropped) and writes, per micro-batch, the county-days it changed into an
update log partitioned by batch id. A batch that is re-run after a failure overwrites its
own partition, and the checkpoint records progress, so a restart neither loses nor
double-counts rows. The current table is the newest logged version of each key.
"""
