"""Spark session helpers.

``get_session`` builds a session with the settings the operators assume
(UTC, adaptive execution, skew handling).  ``checkpoint_dir`` returns the
shared folder named by ``spark.checkpoint.dir``; a caller may pass a fallback
that is used only when the setting is absent (tests on one machine).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Samples keep up to 5,000 rows per band; each partition then sends no more than those.
    "spark.sql.optimizer.windowGroupLimitThreshold": "5000",
}


def get_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marshlens", **conf) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder; ``fallback`` is used only when none is set."""
    sc = spark.sparkContext
    value = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        if fallback is None:
            raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
        value = fallback
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(value)
    return sc.getCheckpointDir() or value


def has_checkpoint_dir(spark: SparkSession) -> bool:
    return bool(spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None))


def cut_lineage(df):
    """Materialise ``df`` and cut its lineage.

    Uses a reliable checkpoint in the cluster's checkpoint folder when one is
    configured; otherwise keeps the rows persisted (memory, then disk), which
    still stops repeated recomputation but recomputes from the source after
    an executor loss.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if has_checkpoint_dir(spark):
        checkpoint_dir(spark)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
