"""Read the landed input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wirelens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Scan a whole input table. Later filters and projections reach the scan.

    With ``spread``, a scan that yields fewer splits than the session's
    parallelism (a small table stored as one row group) is redistributed
    round-robin so CPU-heavy text work uses every core; a large table already
    has more splits than cores and is left as it is.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(data_dir, name))
    return spread_for_cpu(df) if spread else df


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Repartition round-robin when there are fewer partitions than cores."""
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access keep the scan as planned
        return df
    return df.repartition(cores) if splits < cores else df
