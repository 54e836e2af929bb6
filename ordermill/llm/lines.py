"""Corpus-wide line deduplication by exact match and edit distance.

Exact duplicates are removed by one aggregation over line hashes. The distinct lines are then joined on segments
(Li, Deng, Wang and Feng, 2011): k edits leave one of a line's k + 1 segments unchanged, so each line
is indexed by its segments and probes the substrings where a shorter line's segments could occur.
This step shuffles only hashes. Lines that share a bucket are then joined back to their text and verified
by banded bit-parallel edit distance. Only built-in Spark functions are used.

Shared boilerplate causes skewed buckets, which are split further without losing any matching pair.
A line needs only one earlier match, so pairs are never materialized: in buckets that remain large, lines are
first compared with their neighbours in sort order, and only unmatched lines probe every tile of the bucket.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill import settings
from ordermill.functions.columns import all_of
from ordermill.llm.corpus import (
    DOC_KEY,
    build_doc_lookup,
    select_with_doc_key,
    row_struct,
    text_or_empty,
)
from ordermill.llm.edit_distance import edit_distance, bind_once
from ordermill.operators.frames import join_null_safe, union_all
from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize, materialize_with_metrics

_LINE_KEY = (*DOC_KEY, "line_no")
_NEIGHBOURS, _CROWD, _TILE_LINES = 64, 24, 256


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 16,
    crowd: int = _CROWD,
    tile_lines: int = _TILE_LINES,
) -> DataFrame:
    """Remove duplicate lines, returning ``(doc_id, text, n_lines, n_repeated, n_similar)`` per document.

    A line is dropped if an earlier one, by ``doc_id`` and line number, is identical (``n_repeated``) or within
    ``max_edits`` (``n_similar``), even if that line is also dropped. Null ids sort first, and texts that
    share an id are ordered by hash. Leading and trailing whitespace is ignored, and blank lines are always kept.
    Lines shorter than ``min_length`` characters are compared only for equality, since a few edits would match
    unrelated lines. A null text stays null.

    Buckets with more than ``crowd`` lines are split, and a task compares ``tile_lines`` lines per side at
    a time. Neither setting affects the result.
    """
    return _remove_duplicate_lines(docs, max_edits, min_length, crowd, tile_lines)


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 16
) -> DataFrame:
    """Apply :func:`deduplicate_lines` to ``text``, leaving all other columns unchanged."""
    without_text = row_struct().withField("text", F.lit(""))
    deduped = _remove_duplicate_lines(
        docs, max_edits, min_length, _CROWD, _TILE_LINES, row=without_text
    )
    return deduped.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int,
    min_length: int,
    crowd: int,
    tile_lines: int,
    **extra_cols: Column,
) -> DataFrame:
    distinct_lines = materialize(_first_occurrences(docs, max_edits, min_length))
    near_duplicates = _find_near_duplicate_lines(
        _bucket_candidate_lines(docs, distinct_lines, max_edits, crowd),
        max_edits,
        tile_lines,
    ).select("place.*")
    line_numbers = distinct_lines.select(
        *DOC_KEY, F.col("line_no").alias("new")
    ).unionByName(
        near_duplicates.select(*DOC_KEY, F.col("line_no").alias("similar")),
        allowMissingColumns=True,
    )
    lines_by_doc = line_numbers.groupBy(*DOC_KEY).agg(
        F.collect_list("new").alias("new"), F.collect_set("similar").alias("similar")
    )

    texts = select_with_doc_key(
        docs,
        F.col("text").cast("string"),
        *[value.alias(name) for name, value in extra_cols.items()],
    )
    annotated = join_null_safe(texts, lines_by_doc, DOC_KEY, "left")
    annotated = annotated.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("new", "similar")}
    )
    annotated = annotated.withColumn("lines", _split_lines())
    blank_line_nos = F.transform(
        "lines", lambda line, line_no: F.when(_trim_line(line) == "", line_no)
    )
    annotated = annotated.withColumn(
        "kept",
        F.concat(F.array_compact(blank_line_nos), F.array_except("new", "similar")),
    )
    text = F.array_join(
        F.transform(F.sort_array("kept"), lambda line_no: F.get("lines", line_no)), "\n"
    )
    return annotated.select(
        "doc_id",
        F.when(F.isnotnull("text"), text).alias("text"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept") - F.size("similar")).alias("n_repeated"),
        F.size("similar").alias("n_similar"),
        *extra_cols,
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _first_occurrences(docs: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return the position of the first occurrence of each non-blank line, with its ``buckets``.

    ``buckets`` is null for lines shorter than ``min_length``. Lines are identified by a combined 96-bit hash.
    """
    lines = select_with_doc_key(docs, "text").select(
        *DOC_KEY,
        F.posexplode(F.transform(_split_lines(), _trim_line)).alias("line_no", "line"),
    )
    lines = lines.withColumn("length", F.length("line")).where(F.col("length") > 0)
    buckets = F.when(F.col("length") >= min_length, _segment_buckets(max_edits))
    occurrence = F.struct(*_LINE_KEY, buckets.alias("buckets")).alias("first")
    hashed = lines.select(
        F.xxhash64("line").alias("hash"), F.hash("line").alias("more_hash"), occurrence
    )
    return (
        hashed.groupBy("hash", "more_hash")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _segment_buckets(max_edits: int) -> Column:
    """Return a line's bucket keys: its ``max_edits + 1`` indexed segments, followed by its other probe keys.

    Lines are binned by length, and all lines in a bin are segmented the same way: equal-sized segments from
    the start, with the last one aligned to the end. At least one unchanged segment has no more edits than
    segments on either side, so only a few shifts need to be probed per segment.
    """
    bin_width = 4 * max_edits or 1
    line_bin = F.col("length") - F.col("length") % bin_width

    def hash_segment(length_bin: Column, segment: int, shift: int) -> Column:
        size = (length_bin / (max_edits + 1)).cast("int")
        start = (
            F.col("length") - size if segment == max_edits else size * segment + shift
        )
        return F.xxhash64(
            length_bin, F.lit(segment), F.substring("line", start + 1, size)
        )

    probes = [(segment, 0) for segment in range(max_edits + 1)]
    for segment in range(max_edits):
        probes += [
            (segment, shift)
            for shift in range(max(-segment, segment - max_edits), segment + 1)
            if shift
        ]
    keys, lower_bin_keys = (
        F.array(*[hash_segment(line_bin - offset, *probe) for probe in probes])
        for offset in (0, bin_width)
    )
    return F.when(
        F.col("length") - max_edits < line_bin, F.concat(keys, lower_bin_keys)
    ).otherwise(keys)


def _shared_buckets(entries: DataFrame) -> Lookup:
    """Return the line count (``members``) of each bucket with an indexed line and at least one other line."""
    buckets = entries.groupBy("bucket").agg(
        F.count("*").alias("members"), F.bool_or("is_indexed").alias("is_used")
    )
    return Lookup.computed(
        buckets.where("members > 1 AND is_used").drop("is_used"), ["bucket"]
    )


def _bucket_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, max_edits: int, crowd: int
) -> DataFrame:
    """Return one row per candidate line and bucket, with the line's position (``place``) and text."""
    entries = distinct_lines.select(
        *_LINE_KEY, F.posexplode("buckets").alias("slot", "bucket")
    )
    entries = entries.withColumn("is_indexed", F.col("slot") <= max_edits).drop("slot")
    entries = _shared_buckets(entries).join(entries, "inner")
    entry = F.struct(
        "line_no",
        "bucket",
        "is_indexed",
        (F.col("members") > crowd).alias("is_crowded"),
    )
    candidate_lookup = build_doc_lookup(
        entries.groupBy(*DOC_KEY).agg(F.collect_list(entry).alias("wanted"))
    )

    texts = candidate_lookup.join(
        select_with_doc_key(docs, "text"), "inner"
    ).withColumn("lines", _split_lines())
    entries_with_text = F.transform(
        "wanted", lambda x: x.withField("line", _trim_line(F.get("lines", x.line_no)))
    )
    lines = texts.select(*DOC_KEY, F.inline(entries_with_text)).distinct()
    buckets = F.when(F.col("is_crowded"), _alphabet_buckets(max_edits)).otherwise(
        F.array("bucket")
    )
    lines = materialize(
        lines.select(
            F.struct(*_LINE_KEY).alias("place"),
            "line",
            "is_indexed",
            buckets.alias("buckets"),
        )
    )
    return lines.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _alphabet_buckets(max_edits: int) -> Column:
    """Split a bucket into sub-buckets so that any two lines within ``max_edits`` still share at least one.

    The alphabet is partitioned into ``2 * max_edits + 1`` parts. An edit affects at most two parts, so for
    at least one part both lines have the same subsequence of characters.
    """
    num_parts = 2 * max_edits + 1

    def hash_subsequence(codes: Column, part: int) -> Column:
        return F.xxhash64(
            "bucket",
            F.lit(part),
            F.filter(codes, lambda code: code % num_parts == part),
        )

    code_points = F.transform(F.split("line", ""), lambda character: F.ascii(character))
    return bind_once(
        code_points,
        lambda codes: F.array(
            *[hash_subsequence(codes, part) for part in range(num_parts)]
        ),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, max_edits: int, tile_lines: int
) -> DataFrame:
    """Return the position (``place``) of each line within ``max_edits`` of an earlier line in a shared bucket."""
    buckets = _shared_buckets(lines)
    lines = buckets.join(lines, "inner").withColumn(
        "tiles", F.ceil(F.col("members") / tile_lines)
    )
    if buckets.table.where(F.col("members") > tile_lines).isEmpty():
        return _match_earlier_lines(lines, lines, ["bucket"], max_edits)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Salt each row along one axis of its bucket's join grid and replicate it along the other."""
        salt = F.pmod(F.xxhash64("place"), salt_col)
        replicas = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        return (
            batch_counts.join(df, "inner")
            .withColumn(salt_col, salt)
            .withColumn(replica_col, replicas)
        )

    matched = _match_sorted_neighbours(
        lines.where("tiles > 1").select("place", "line").distinct(), max_edits
    )
    unmatched = materialize(lines.join(matched, "place", "anti"))
    batch_counts = unmatched.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_lines).alias("batches")
    )
    batch_counts = Lookup.computed(batch_counts, ["bucket"])
    # Grid cells are small but CPU-intensive, so distribute them evenly rather than partitioning by data size.
    join_keys = ["bucket", "tiles", "batches"]
    num_partitions = settings.get_shuffle_partitions(lines.sparkSession)
    later = salt_and_replicate(unmatched, "batches", "tiles").repartition(
        num_partitions, *join_keys
    )
    earlier = salt_and_replicate(lines, "tiles", "batches").repartition(
        num_partitions, *join_keys
    )
    return matched.union(_match_earlier_lines(later, earlier, join_keys, max_edits))


def _match_sorted_neighbours(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the positions of lines with an earlier match nearby in sort order, e.g. lines differing by a counter.

    Repeats on the unmatched lines as long as each pass matches more than half of its input.
    """
    results = []
    num_partitions = settings.get_shuffle_partitions(lines.sparkSession)
    while True:
        ordered = lines.repartitionByRange(num_partitions, "line").sortWithinPartitions(
            "line"
        )
        runs = ordered.selectExpr(
            "*",
            f"monotonically_increasing_id() div {_NEIGHBOURS} AS run",
            "true AS is_indexed",
        )
        runs, input_metrics = materialize_with_metrics(runs, lines=F.count("*"))
        matched, match_metrics = materialize_with_metrics(
            _match_earlier_lines(runs, runs, ["run"], max_edits), lines=F.count("*")
        )
        results.append(matched)
        if 2 * match_metrics["lines"] <= input_metrics["lines"]:
            return union_all(results)
        lines = runs.join(matched, "place", "anti").select("place", "line")


def _match_earlier_lines(
    later: DataFrame, earlier: DataFrame, join_keys: list[str], max_edits: int
) -> DataFrame:
    """Return the positions of ``later`` lines within ``max_edits`` of an ``earlier`` line with the same join keys."""
    keys_match = all_of(
        F.col(f"later.{name}") == F.col(f"earlier.{name}") for name in join_keys
    )
    is_candidate = F.expr(
        "earlier.place < later.place AND (earlier.is_indexed OR later.is_indexed)"
    )
    is_similar = (
        edit_distance(F.col("later.line"), F.col("earlier.line"), max_edits)
        <= max_edits
    )
    return (
        later.alias("later")
        .join(earlier.alias("earlier"), keys_match & is_candidate & is_similar, "semi")
        .select("place")
    )
