"""Input table readers. Each table is a file or folder at `<folder>/<name>.parquet`, read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from larder.schemas import INPUT_SCHEMAS
from larder.session import configure

TRIGGER_BYTES_PER_CORE = 512 * 1024 * 1024
# By default a file stream ignores files that are a week older than the newest it has seen.
_NO_AGE_LIMIT = "36500d"
_MIN_CORE_UTILIZATION = 0.75


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the full input table as a batch DataFrame."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def stream(
    spark: SparkSession, folder: str, table_name: str, trigger_bytes: int | None = None
) -> DataFrame:
    """Read the input table as a stream, starting from its earliest file."""
    return stream_files(
        spark,
        f"{folder}/{table_name}.parquet",
        INPUT_SCHEMAS[table_name],
        trigger_bytes,
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, trigger_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files under `path`, oldest first, up to `trigger_bytes` (but at least one file) per trigger."""
    limits = {
        "maxFileAge": _NO_AGE_LIMIT,
        "maxBytesPerTrigger": trigger_bytes or default_trigger_bytes(spark),
    }
    return (
        configure(spark)
        .readStream.schema(schema)
        .options(**limits)
        .parquet(path, recursiveFileLookup=True)
    )


def default_trigger_bytes(spark: SparkSession) -> int:
    """Return a trigger size scaled to the cluster's parallelism. It does not affect any job's output."""
    return TRIGGER_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A scan with more splits than cores, or with non-empty splits for most cores, is returned unchanged,
    so this never shuffles large inputs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    min_splits = _MIN_CORE_UTILIZATION * cores
    # Count non-empty splits: when a row group spans several splits, only one of them gets its rows.
    if splits > cores or (
        splits >= min_splits
        and df.select(spark_partition_id()).distinct().count() >= min_splits
    ):
        return df
    return df.repartition(cores)
