"""Helpers for building small synthetic corpora."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
}

# Column names that collide with the operators' own columns, plus one that needs quoting.
CLASHING_NAMES = """
    row text_hash size rate copies count score held_out lang_pred prediction line lines words label node block
    keepers window position start part spans vector features a.b
""".split()

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi tu ra ne so pi".split(),
    "bb": "sch ung ei ber lich ße ün ne".split(),
    "cc": "ка ло ми ту ра не жи вы".split(),
}


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def create_table_df(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(table(name, rows)).coalesce(3)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_table_df(spark, "documents", enumerate(texts))


def write_corpus(
    data_dir: Path, extra_columns: Iterable[str] = (), **tables: list[tuple]
) -> str:
    """Write all corpus tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        arrow_table = table(name, tables.get(name, []))
        for column in extra_columns:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def words(rng: Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "aa") -> str:
    return " ".join(words(rng, num_words, language))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
