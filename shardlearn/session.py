"""Local SparkSession factory for callers without an existing session."""

from pyspark.sql import SparkSession


def create_local_session(cores: int, **overrides: str) -> SparkSession:
    """Create a local-mode session. On a cluster, use the session configured by ``spark-submit``."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Share the codegen cache across all jobs and streams in the session.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Highly compressed arrays produce small files that are expensive to decode; let Spark split them.
        "spark.sql.files.openCostInBytes": "256k",
        # Avoid TCP acknowledgement delays in short tasks, such as per-epoch training tasks.
        "spark.python.unix.domain.socket.enabled": "true",
        # Recording the Python call site of every Column makes wide plans slow to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("shardlearn")
    return builder.config(map=defaults | overrides).getOrCreate()
