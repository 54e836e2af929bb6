"""Read and write token ids as ORC files.

``<location>/documents`` has one row per document, globally sorted by ascending ``doc_id``. ORC stores
the ids with integer run-length encoding, in stripes that are read in parallel; a row index and a
Bloom filter on ``doc_id`` let readers skip irrelevant files, stripes and row groups.
``<location>/parts`` has one row per write task, holding that task's start offset in the global token
stream. It is written last, so an interrupted initial write cannot be mistaken for a complete one.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.corpus import select_with_doc_key, text_or_empty
from ordermill.llm.tokenizing import Encoder
from ordermill.operators.lookup import Lookup
from ordermill.sources import files

_ENCODED_SCHEMA = "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
_PARTS_SCHEMA = "part int, part_start bigint"


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the ids to ``location``, which must not already be in use.

    Rows are not deduplicated, so documents repeated by a mix stay repeated. An empty text is encoded as
    just ``end_id``. Null document ids sort last, and texts with the same id are ordered by text hash.
    """
    spark = docs.sparkSession
    encoded = _encode_texts(
        _sort_documents(docs), Path(tokenizer_file).read_text(encoding="utf-8"), end_id
    )
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.size.check.ratio": 1,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
    }
    encoded.withColumn("part", F.spark_partition_id()).write.options(**options).orc(
        files.join(location, "documents")
    )

    # The unpartitioned window is safe because there is only one row per write task.
    part_sizes = (
        _read_documents(spark, location)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    part_sizes.select("part", part_start.alias("part_start")).write.orc(
        files.join(location, "parts")
    )


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read one ``(doc_id, start, n_tokens, token_ids)`` row per document; ``start`` is its global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes.
    """
    parts = Lookup.stored(
        spark.read.schema(_PARTS_SCHEMA).orc(files.join(location, "parts")), ["part"]
    )
    joined = parts.join(_read_documents(spark, location))
    return joined.selectExpr(
        "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
    )


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(
        files.join(location, "documents")
    )


def _sort_documents(docs: DataFrame) -> DataFrame:
    # Use the input partition id as the final tie-breaker, so heavily duplicated rows do not skew one range partition.
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "reader"]
    texts = select_with_doc_key(
        docs, F.spark_partition_id().alias("reader"), text_or_empty().alias("text")
    )
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )


def _encode_texts(texts: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    # Workers keep broadcast values across tasks, so an encoder stored here is reused along with its piece cache.
    worker_cache = texts.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in worker_cache.value:
            worker_cache.value["encoder"] = Encoder(worker_cache.value["definition"])
        encoder, offset = worker_cache.value["encoder"], 0
        for batch in batches:
            for rows, ids, bounds in encoder.encode(batch["text"]):
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                columns = [
                    batch["doc_id"][rows],
                    offset + bounds[:-1],
                    np.diff(bounds),
                    arrays.to_list_array(ids, bounds),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "offset", "n_tokens", "token_ids"]
                )
                offset += len(ids)

    return texts.mapInArrow(encode_batches, _ENCODED_SCHEMA)
