"""Session settings the jobs are designed for.

Everything here can be overridden by ``spark-submit --conf``; the defaults
are applied only where the session has no value of its own.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SCALE_DEFAULTS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed
    # ones in joins, and broadcast a join side only once its measured size
    # is under the threshold.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Large input splits for scans of big Parquet tables.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Arrow batches for the few pandas steps.
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_scale_defaults(spark: SparkSession) -> SparkSession:
    """Set each of :data:`SCALE_DEFAULTS` that the session has not set."""
    for key, value in SCALE_DEFAULTS.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
    return spark
