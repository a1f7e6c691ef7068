"""Session settings the monitoring jobs expect.

Jobs read zone-free timestamps and compare them with zone-free literals, so
the session time zone only matters for display; UTC keeps it neutral.
Adaptive execution re-plans joins and coalesces small shuffle partitions at
run time; skew-join splitting handles hot customers in joins.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int = 8, app: str = "txwatch", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), if set."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def materialize(df):
    """Keep ``df`` for reuse by several jobs.

    With a shared checkpoint folder configured the data is checkpointed
    there (reliable: a lost executor costs no recomputation and the lineage
    is cut); otherwise it is cached in memory and on local disk, and lost
    blocks are recomputed from the (deterministic) lineage.
    """
    from pyspark import StorageLevel

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if checkpoint_dir(df.sparkSession):
        # Cached first, so writing the checkpoint does not compute the rows again.
        stable = cached.checkpoint(eager=True)
        cached.unpersist()
        return stable
    return cached
