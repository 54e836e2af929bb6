"""Declarative data-quality checks, all evaluated in a single scan of a table.

Checks are plain data with Spark SQL conditions, so a suite can be serialized, inspected and edited.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import prevent_inlining, coalesce_zero
from ordermill.functions.sql import literal, quoted
from ordermill.operators.lookup import Lookup, estimate_memory_bytes
from ordermill.sources.scratch import materialize, materialize_with_metrics
from ordermill.sources.tables import DENSE_CODEC

# Outcome codes for one check on one row. A row's outcomes are encoded as a string with one character per check.
_OUT_OF_SCOPE = "-"
_MISSING = "m"
_PASSED = "p"
_FAILED = "f"
# Marks rows that were already counted as passed, but whose value turned out to be a duplicate.
_REPEATED = "r"
# With many more checks than this in one projection, the generated code is too large for the JVM to compile.
_CHECKS_PER_STEP = 20


@dataclass(frozen=True)
class Check:
    """An expectation about one column.

    Attributes:
        passes: the SQL predicate that a row must satisfy, or None for a uniqueness check.
        scope: the SQL predicate that selects the rows the check applies to.
        mostly: the fraction of evaluated rows that must pass for the check to succeed.
        skips_nulls: whether nulls are counted as missing instead of being evaluated.
    """

    expectation: str
    column: str
    passes: str | None
    scope: str = "true"
    mostly: float = 1.0
    skips_nulls: bool = True

    def __post_init__(self) -> None:
        if not 0 <= self.mostly <= 1:
            raise ValueError(f"mostly must lie between 0 and 1, not {self.mostly}")

    @property
    def label(self) -> str:
        return f"{self.expectation}:{self.column}"

    @property
    def evaluated(self) -> str:
        """SQL predicate for whether the check evaluates a row. Never null."""
        not_null_clause = (
            f" AND {quoted(self.column)} IS NOT NULL" if self.skips_nulls else ""
        )
        return f"(({self.scope}) IS TRUE{not_null_clause})"

    @property
    def unexpected(self) -> str:
        """SQL predicate for a row-level failure. Never null, and always false for uniqueness checks."""
        return (
            "false"
            if self.passes is None
            else f"({self.evaluated} AND ({self.passes}) IS NOT TRUE)"
        )

    def where(self, scope: str) -> "Check":
        return replace(self, scope=scope)

    def tolerating(self, mostly: float) -> "Check":
        return replace(self, mostly=mostly)

    def named(self, expectation: str) -> "Check":
        return replace(self, expectation=expectation)


def not_null(column: str) -> Check:
    return Check("not_null", column, f"{quoted(column)} IS NOT NULL", skips_nulls=False)


def is_null(column: str) -> Check:
    return Check("is_null", column, f"{quoted(column)} IS NULL", skips_nulls=False)


def unique(column: str) -> Check:
    """Expect unique values. Every occurrence of a duplicated value counts as unexpected."""
    return Check("unique", column, None)


def in_set(column: str, values: Sequence) -> Check:
    return Check(
        "in_set", column, f"{quoted(column)} IN ({', '.join(map(literal, values))})"
    )


def at_least(column: str, minimum: float) -> Check:
    return Check("at_least", column, f"{quoted(column)} >= {literal(minimum)}")


def between(column: str, minimum: float, maximum: float) -> Check:
    return Check(
        "between",
        column,
        f"{quoted(column)} BETWEEN {literal(minimum)} AND {literal(maximum)}",
    )


def length_between(column: str, min_length: int, max_length: int) -> Check:
    return Check(
        "length_between",
        column,
        f"length({quoted(column)}) BETWEEN {min_length} AND {max_length}",
    )


def matches(column: str, pattern: str) -> Check:
    """Expect the Java regular expression ``pattern`` to match anywhere in the value."""
    return Check("matches", column, f"{quoted(column)} RLIKE {literal(pattern)}")


def never_matches(column: str, pattern: str) -> Check:
    return Check(
        "never_matches", column, f"{quoted(column)} NOT RLIKE {literal(pattern)}"
    )


def after(column: str, other_column: str) -> Check:
    """Expect ``column`` to be strictly greater than ``other_column``, which must not be null."""
    return Check("after", column, f"{quoted(column)} > {quoted(other_column)}")


def suite_to_json(suite: Sequence[Check]) -> str:
    return json.dumps([asdict(check) for check in suite], ensure_ascii=False, indent=2)


def suite_from_json(text: str) -> list[Check]:
    return [Check(**fields) for fields in json.loads(text)]


def within_tolerance(
    unexpected: Column, evaluated: Column, mostly: Column | float
) -> Column:
    """Return whether the pass rate is at least ``mostly``. True when no rows were evaluated."""
    return F.coalesce(
        F.try_divide(evaluated - unexpected, evaluated) >= mostly, F.lit(True)
    )


@dataclass(frozen=True)
class Tally:
    """A table and the validation metrics observed while writing it to scratch, for callers that need both.

    Attributes:
        rows: the materialized table.
        counts: the report counts for each check, keyed by ``place`` (its index in the suite).
        repeated: the duplicate values in scope for each uniqueness check, treating null as a value.
    """

    rows: DataFrame
    counts: DataFrame
    repeated: Mapping[Check, Lookup]

    @classmethod
    def of(cls, df: DataFrame, suite: Sequence[Check]) -> "Tally":
        """Materialize and validate ``df`` in one scan. Each uniqueness check also rescans its materialized column."""
        conditions = dict.fromkeys(
            sql
            for check in suite
            for sql in (check.scope, check.evaluated, check.unexpected)
        )
        metric_names = {sql: f"met_{i}" for i, sql in enumerate(conditions)}
        observation = Observation()
        observed = df.observe(
            observation,
            *[
                F.count_if(F.expr(sql)).alias(name)
                for sql, name in metric_names.items()
            ],
        )
        materialized = materialize(observed, DENSE_CODEC)
        metrics = observation.get

        counts, duplicates = [], {}
        for index, check in enumerate(suite):
            in_scope, evaluated, failed = (
                metrics[metric_names[sql]]
                for sql in (check.scope, check.evaluated, check.unexpected)
            )
            if check.passes is None:
                duplicates[check], failed = _find_duplicate_values(materialized, check)
            counts.append(f"({index}, {in_scope}L, {in_scope - evaluated}L, {failed}L)")
        counts_sql = f"VALUES {', '.join(counts)} AS counts(place, element_count, missing_count, unexpected_count)"
        return cls(
            materialized, df.sparkSession.sql(counts_sql).coalesce(1), duplicates
        )


def _find_duplicate_values(df: DataFrame, check: Check) -> tuple[Lookup, int]:
    """Return the duplicate values, including null, and the number of non-null rows that fail the uniqueness check."""
    column = quoted(check.column)
    duplicates = (
        df.where(check.scope)
        .groupBy(column)
        .agg(F.count("*").alias("_copies"))
        .where("_copies > 1")
    )
    failed_count = coalesce_zero(F.sum(F.when(F.isnotnull(column), F.col("_copies"))))
    duplicates, metrics = materialize_with_metrics(
        duplicates,
        size_bytes=estimate_memory_bytes(duplicates.select(column)),
        failed=failed_count,
    )
    return (
        Lookup(
            duplicates.select(column),
            [check.column],
            metrics["size_bytes"],
            null_is_a_key=True,
        ),
        metrics["failed"],
    )


def build_validation_report(
    df: DataFrame,
    suite: Sequence[Check],
    group_by: Sequence[str] = (),
    tally: Tally | None = None,
) -> DataFrame:
    """Return row counts and a success flag for each check, over the whole table or per ``group_by`` group.

    For a whole-table report, pass the ``tally`` computed for the same ``df`` and ``suite`` to avoid another scan.
    """
    if not suite:
        raise ValueError("a suite needs at least one check")

    def count_with_outcome(*codes: str) -> Column:
        return F.expr(
            f"sum(IF(outcome IN ({', '.join(map(literal, codes))}), count, 0))"
        )

    def get_by_check_index(values: list) -> Column:
        return F.expr(f"get(array({', '.join(map(literal, values))}), place)")

    if tally is not None:
        counts = tally.counts
    else:
        counts = (
            _count_outcomes(df, suite, group_by)
            .select(
                *group_by,
                "count",
                F.posexplode(F.split("outcomes", "")).alias("place", "outcome"),
            )
            .groupBy(*group_by, "place")
            .agg(
                count_with_outcome(_MISSING, _PASSED, _FAILED).alias("element_count"),
                count_with_outcome(_MISSING).alias("missing_count"),
                count_with_outcome(_FAILED, _REPEATED).alias("unexpected_count"),
            )
        )
    mostly = get_by_check_index([float(check.mostly) for check in suite])
    return counts.select(
        *group_by,
        get_by_check_index([check.expectation for check in suite]).alias("expectation"),
        get_by_check_index([check.column for check in suite]).alias("column_name"),
        "element_count",
        "missing_count",
        "unexpected_count",
        mostly.alias("mostly"),
        within_tolerance(
            F.col("unexpected_count"), F.expr("element_count - missing_count"), mostly
        ).alias("success"),
    )


def _outcome(check: Check) -> str:
    return f"""CASE WHEN {check.unexpected} THEN '{_FAILED}' WHEN {check.evaluated} THEN '{_PASSED}'
                    WHEN {check.scope} THEN '{_MISSING}' ELSE '{_OUT_OF_SCOPE}' END"""


def _count_outcomes(
    df: DataFrame, suite: Sequence[Check], group_by: Sequence[str]
) -> DataFrame:
    """Count the rows with each combination of outcomes.

    Grouping sets count the outcome combinations and the values checked for uniqueness in the same scan,
    so the shuffle contains only one narrow row per such value plus a few rows per task.
    """
    unique_check_indices = {
        f"_value_{index}": index
        for index, check in enumerate(suite)
        if check.passes is None
    }
    outcomes = [_outcome(check) for check in suite]
    while len(outcomes) > _CHECKS_PER_STEP:
        df = df.withColumn(
            "_so_far",
            prevent_inlining(F.concat(*map(F.expr, outcomes[:_CHECKS_PER_STEP]))),
        )
        outcomes = ["_so_far", *outcomes[_CHECKS_PER_STEP:]]
    evaluated = df.selectExpr(
        *map(quoted, group_by),
        f"concat({', '.join(outcomes)}) AS outcomes",
        *[
            f"IF({suite[index].evaluated}, {quoted(suite[index].column)}, NULL) AS {name}"
            for name, index in unique_check_indices.items()
        ],
    )
    grouping_columns = ["outcomes", *unique_check_indices]
    counts = evaluated.groupingSets(
        [[*group_by, name] for name in grouping_columns], *group_by, *grouping_columns
    ).count()

    all_out_of_scope = _OUT_OF_SCOPE * len(suite)
    duplicate_outcomes = [
        F.when(
            F.expr(f"{name} IS NOT NULL AND count > 1"),
            all_out_of_scope[:index] + _REPEATED + all_out_of_scope[index + 1 :],
        )
        for name, index in unique_check_indices.items()
    ]
    outcome_counts = counts.select(
        *group_by,
        F.coalesce("outcomes", *duplicate_outcomes).alias("outcomes"),
        "count",
    )
    if group_by:
        return outcome_counts
    # Add a zero-count row so that an empty table still produces a report row for every check.
    return outcome_counts.unionByName(
        df.sparkSession.sql(f"SELECT '{all_out_of_scope}' AS outcomes, 0L AS count")
    )


def summarize(report: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a validation report into an overall result with the sorted labels of the failed checks."""
    failed = ~F.col("success")
    failed_label = F.when(failed, F.concat_ws(":", "expectation", "column_name"))
    return report.groupBy(*group_by).agg(
        F.bool_and("success").alias("success"),
        F.count("*").alias("total"),
        F.count_if(failed).alias("failed"),
        F.sort_array(F.collect_list(failed_label)).alias("failures"),
    )


def find_violations(df: DataFrame, suite: Sequence[Check]) -> DataFrame:
    """Return the rows that fail any check, with the sorted labels of those checks in ``failed_checks``."""
    tagged, labels = df, []
    for index, check in enumerate(sorted(suite, key=lambda check: check.label)):
        failure_condition = check.unexpected
        if check.passes is None:
            count_column = f"_copies_{index}"
            counts = (
                df.where(check.evaluated)
                .groupBy(check.column)
                .agg(F.count("*").alias(count_column))
            )
            tagged = Lookup.computed(
                counts.where(f"{count_column} > 1"), [check.column]
            ).join(tagged)
            failure_condition = f"{check.evaluated} AND {count_column} IS NOT NULL"
        labels.append(f"IF({failure_condition}, {literal(check.label)}, NULL)")
    # Most rows are valid, so use a newline-delimited string, which is cheap to build when there are no labels.
    failed_labels = prevent_inlining(
        F.expr(f"concat_ws('\\n', {', '.join(labels)})")
    ).alias("failed_checks")
    violations = tagged.select(*df.columns, failed_labels).where("failed_checks != ''")
    return violations.withColumn(
        "failed_checks", F.array_distinct(F.split("failed_checks", "\n"))
    )


def top_failing_values(df: DataFrame, suite: Sequence[Check], top_n: int) -> DataFrame:
    """Return each check's most frequent failing values as strings, with their rank (``position``) and ``row_count``."""
    stack_args = ", ".join(
        f"""{literal(check.expectation)}, {literal(check.column)}, {2 if check.passes is None else 1},
            IF({check.evaluated if check.passes is None else check.unexpected},
               array(CAST({quoted(check.column)} AS string)), NULL)"""
        for check in suite
    )
    rank_window = Window.partitionBy("expectation", "column_name").orderBy(
        F.desc("row_count"), "value"
    )
    return (
        df.selectExpr(
            f"stack({len(suite)}, {stack_args}) AS (expectation, column_name, rows_to_fail, suspect)"
        )
        .withColumn("value", F.explode("suspect"))
        .groupBy("expectation", "column_name", "rows_to_fail", "value")
        .agg(F.count("*").alias("row_count"))
        .where("row_count >= rows_to_fail")
        .select(
            "expectation",
            "column_name",
            F.row_number().over(rank_window).alias("position"),
            "value",
            "row_count",
        )
        .where(F.col("position") <= top_n)
    )
