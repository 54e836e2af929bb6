"""Read and write Parquet tables."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from ordermill.schema import TABLE_TYPES, ddl
from ordermill.sources import files

# Spark's default codec (Snappy) has no entropy coding, so it compresses hashed keys, names and addresses poorly.
DENSE_CODEC = "zstd"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(ddl(TABLE_TYPES[name])).parquet(
        files.join(data_dir, f"{name}.parquet")
    )


def empty_table(spark: SparkSession, types: dict[str, str]) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in types.items()]
        )
        .limit(0)
    )


def read_or_empty(
    spark: SparkSession, location: str, types: dict[str, str]
) -> DataFrame:
    """Read a table's declared columns, or return an empty DataFrame if the table does not exist."""
    if not files.exists(spark, location):
        return empty_table(spark, types)
    return spark.read.schema(ddl(types)).parquet(location).select(*types)


def replace_table(
    rows: DataFrame, location: str, codec: str | None = None
) -> DataFrame:
    """Overwrite ``location`` with ``rows`` and return a DataFrame backed by the written files."""
    rows.write.mode("overwrite").parquet(location, compression=codec)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def replace_dense(rows: DataFrame, location: str) -> DataFrame:
    """Like :func:`replace_table`, but with stronger compression for large tables."""
    return replace_table(rows, location, DENSE_CODEC)


def replace_measured(
    rows: DataFrame, location: str, **measures: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`replace_table`, but also compute the named aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[expr.alias(name) for name, expr in measures.items()]
    )
    return replace_table(observed, location), observation.get


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame across all cores if its scan has too few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
