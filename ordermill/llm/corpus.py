"""Document table helpers shared by all operators: text access, join keys and the holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.lookup import Lookup
from ordermill.sources import files

DOC_KEY = ("doc_id", "text_hash")

_FOLDS, _HELD_OUT_FOLD = 4, 2


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_with_doc_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by the given columns."""
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        *columns,
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


def build_doc_lookup(df: DataFrame) -> Lookup:
    """Compute a lookup for joining to documents on ``DOC_KEY``. ``df`` must have at most one row per key."""
    return Lookup.computed(df, DOC_KEY, null_is_a_key=True)


def is_held_out() -> Column:
    """Flag the holdout set: a deterministic quarter of the ids, used for evaluation but never for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)
