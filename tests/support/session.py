"""Local SparkSession setup for the test suite."""

from pathlib import Path

from pyspark.sql import SparkSession

# Tests have a high allocation rate and tolerate GC pauses. Unsupported JVM options are ignored.
_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


def start_session(scratch_dir: Path) -> SparkSession:
    """Start a local session on all cores that retries failed tasks once to mimic a cluster."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(scratch_dir / "checkpoints"))
    return spark
