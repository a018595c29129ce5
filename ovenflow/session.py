"""A SparkSession configured the way the jobs are meant to run.

The library does not depend on these settings for correct results (dates are taken
in UTC in code, for instance); they are the recommended defaults for throughput.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Adaptive execution: runtime broadcast of small dimensions, coalescing of small
    # shuffle partitions, and splitting of skewed join partitions (hot franchises).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Scans split into about 128 MB tasks; written files stay below a row cap.
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.maxRecordsPerFile": "20000000",
    # Sales are shuffled several times on their way to the marts; zstd makes them some 40%
    # smaller there than Spark's default.
    "spark.io.compression.codec": "zstd",
    "spark.sql.session.timeZone": "UTC",
    # lower/upper/initcap use the JVM's Unicode case mapping; the ICU path costs a
    # long one-time initialization per executor JVM for the same results on this data.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ovenflow", master: str | None = None, **overrides: str) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``overrides``.

    ``spark.sql.shuffle.partitions`` is left to the caller: size it so that one
    partition of the largest shuffle holds about 128 MB (adaptive execution then
    coalesces the small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
