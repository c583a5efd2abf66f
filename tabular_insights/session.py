"""A Spark session configured for these jobs.

Adaptive execution re-plans at runtime: it coalesces small shuffle partitions,
turns joins whose measured side is small into broadcasts, and splits skewed
partitions of sort-merge joins, so a hot key never sits whole in one task.
On a cluster, pass the shuffle partition count suited to the data size and
point ``spark.checkpoint.dir`` at a shared folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "tabular-insights") -> SparkSession:
    """A session with adaptive execution, UTC time and the UI off; master and shuffle partitions optional."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
