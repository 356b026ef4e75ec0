"""SparkSession builder and default configuration for wardlake jobs."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs run many similar plans. These two settings let batch and streaming queries share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site costs several calls to the JVM for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_MODE_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
    # Small inputs that fan out into many day partitions should still be written by all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the master set by spark-submit, or in local mode if ``local_cores`` is given.

    Results do not depend on this configuration: the library works in any session, regardless of its time zone.
    """
    conf = dict(SPARK_CONF)
    if local_cores:
        conf |= LOCAL_MODE_CONF
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    return (
        SparkSession.builder.appName("wardlake")
        .config(map=conf | (settings or {}))
        .getOrCreate()
    )
