"""Learn data quality rules from a representative baseline table.

Candidate checks are inferred by profiling the table, then evaluated on that same table to determine
which ones hold and what failure tolerance each needs so that data of equal quality still passes.
"""

import itertools
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ordermill.functions.sql import literal, quoted
from ordermill.operators import expectations as expect
from ordermill.operators.expectations import Check
from ordermill.operators.lookup import Lookup, estimate_memory_bytes
from ordermill.runner import side_by_side
from ordermill.sources.scratch import materialize

# A value or shape is frequent if it appears in at least this fraction of rows,
FREQUENT_SHARE = 0.005
# or if it repeats and reaches this fraction of the typical count, regardless of cardinality.
SHARE_OF_TYPICAL = 0.05
# A column has a closed domain if its frequent values cover at least this fraction of its non-null rows.
DOMAIN_COVERAGE = 0.99
# Fraction of values excluded from each tail when learning a range.
RANGE_TAIL = 0.001
# Minimum fraction of evaluated rows that must pass for a candidate to become a rule.
MIN_PASS_RATE = 0.9
# A rule tolerates 1.5 times the observed failures, plus three standard deviations for sampling noise.
FAILURE_RATE_MARGIN = 1.5
TOLERANCE_STDDEVS = 3

_WORD = r"[\p{L}\p{M}\p{N}]++"
_RANGE_ACCURACY = round(2 / RANGE_TAIL)
# Domains up to this in-memory size are inlined in the check. Larger ones are joined as a lookup table.
_MAX_INLINE_BYTES = 4096


@dataclass(frozen=True)
class DomainTable:
    """Lookup table of a column's frequent values or shapes."""

    column: str
    aspect: str
    table: Lookup

    @property
    def flag(self) -> str:
        return f"_is_usual_{self.column}"

    def flagged(self, df: DataFrame) -> DataFrame:
        """Add the column named by ``flag``, which is true where the row's value or shape is in the domain."""
        join_key = (
            F.col(self.column)
            if self.aspect == "value"
            else text_shape(F.col(self.column))
        )
        return (
            self.table.join(df.withColumn("_form", join_key))
            .withColumnRenamed("_is_usual", self.flag)
            .drop("_form")
        )


@dataclass(frozen=True)
class Rule:
    """A check with a human-readable description and its pass rate on the baseline table.

    ``forms`` holds the lookup table for a domain that is too large to inline in the check.
    """

    check: Check
    description: str
    forms: DomainTable | None = None
    pass_rate: float = 1.0


def learn_rules(history: DataFrame, identifiers: Sequence[str]) -> list[Rule]:
    """Learn rules from ``history``. ``identifiers`` are tested for uniqueness but not range, as they keep growing."""
    row_count = history.count()
    if row_count == 0:
        return []
    candidates = [
        *[Rule(expect.not_null(name), "is present") for name in history.columns],
        *[Rule(expect.unique(name), "is unique") for name in identifiers],
        *_learn_sequence_rules(history),
        *_learn_range_rules(history.drop(*identifiers)),
        *_learn_domain_rules(history, row_count),
    ]
    report_rows = _build_report(history, candidates).collect()
    results_by_check = {(row.expectation, row.column_name): row for row in report_rows}
    rules = []
    for rule in candidates:
        row = results_by_check[rule.check.expectation, rule.check.column]
        evaluated = row.element_count - row.missing_count
        failures = row.unexpected_count
        if evaluated and 1 - failures / evaluated >= MIN_PASS_RATE:
            max_failures = (
                FAILURE_RATE_MARGIN * failures + TOLERANCE_STDDEVS * math.sqrt(failures)
            )
            mostly = max(1 - max_failures / evaluated, 0.0)
            rules.append(
                replace(
                    rule,
                    check=rule.check.tolerating(mostly),
                    pass_rate=1 - failures / evaluated,
                )
            )
    return rules


def evaluate_rules(rules: Sequence[Rule], df: DataFrame) -> DataFrame:
    """Validate ``df`` against learned rules, adding each rule's description and baseline pass rate to the report."""
    if not rules:
        return evaluate_rules([Rule(expect.not_null(df.columns[0]), "")], df).limit(0)

    def lookup_by_rule(values: Iterable) -> Column:
        entries = ", ".join(
            f"{literal(rule.check.label)}, {literal(value)}"
            for rule, value in zip(rules, values)
        )
        return F.expr(f"map({entries})[expectation || ':' || column_name]")

    return _build_report(df, rules).withColumns(
        {
            "rule": lookup_by_rule(rule.description for rule in rules),
            "history_pass_rate": lookup_by_rule(rule.pass_rate for rule in rules),
        }
    )


def text_shape(text: Column) -> Column:
    """Reduce a string to its shape: words become ``w`` and phrases ``w w``, as in ``w.w@w.w`` or ``w w, w.``."""
    return F.regexp_replace(F.regexp_replace(text, _WORD, "w"), "w(?: w)++", "w w")


def shape_pattern(shapes: Iterable[str]) -> str:
    """Build a regular expression that matches strings with any of the given shapes."""
    token_patterns = {"w w": f"{_WORD}(?: {_WORD})++", "w": _WORD}
    alternatives = (
        "".join(
            token_patterns.get(part) or re.escape(part)
            for part in re.split("(w w|w)", shape)
        )
        for shape in shapes
    )
    return rf"\A(?:{'|'.join(alternatives)})\z"


def _build_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    for rule in rules:
        df = rule.forms.flagged(df) if rule.forms else df
    return expect.build_validation_report(df, [rule.check for rule in rules])


def _columns_of_type(df: DataFrame, *dtypes: str) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in dtypes]


def _learn_sequence_rules(history: DataFrame) -> Iterator[Rule]:
    for later, earlier in itertools.permutations(
        _columns_of_type(history, "timestamp_ntz"), 2
    ):
        yield Rule(
            expect.after(later, earlier).named(f"after_{earlier}"),
            f"is after {earlier}",
        )


def _learn_range_rules(history: DataFrame) -> Iterator[Rule]:
    """Yield value range rules for numeric columns and length range rules for string columns."""
    numeric_columns = _columns_of_type(history, "int", "bigint", "double")
    string_columns = _columns_of_type(history, "string")
    measures = {name: F.col(name) for name in numeric_columns} | {
        name: F.length(name) for name in string_columns
    }
    if not measures:
        return
    percentiles = [RANGE_TAIL, 1 - RANGE_TAIL]
    bound_exprs = [
        F.percentile_approx(value, percentiles, _RANGE_ACCURACY).alias(name)
        for name, value in measures.items()
    ]
    for name, bounds in history.agg(*bound_exprs).first().asDict().items():
        if bounds and name in numeric_columns:
            yield Rule(
                expect.between(name, *bounds),
                f"lies between {bounds[0]:g} and {bounds[1]:g}",
            )
        elif bounds:
            yield Rule(
                expect.length_between(name, *bounds),
                f"has {bounds[0]} to {bounds[1]} characters",
            )


def _learn_domain_rules(history: DataFrame, size: int) -> Iterator[Rule]:
    """Yield domain rules for string columns, using frequent values if they cover nearly all rows, or else shapes."""
    string_columns = _columns_of_type(history, "string")
    if not string_columns:
        return
    frequent_forms = _count_frequent_forms(history, string_columns, size)
    coverage = (F.sum("count") / F.max("filled")).alias("coverage")
    aggregates = [
        coverage,
        F.count("*").alias("forms"),
        estimate_memory_bytes(frequent_forms.select("form")).alias("bytes"),
    ]
    domains = {
        (row.column, row.aspect): row
        for row in frequent_forms.groupBy("column", "aspect").agg(*aggregates).collect()
    }
    selected_domains = []
    for name in string_columns:
        thresholds = [
            ((name, "value"), DOMAIN_COVERAGE),
            ((name, "shape"), MIN_PASS_RATE),
        ]
        selected_domains += [
            domains[key]
            for key, min_coverage in thresholds
            if key in domains and domains[key].coverage >= min_coverage
        ][:1]
    yield from side_by_side(
        history.sparkSession,
        [
            partial(_build_domain_rule, frequent_forms, domain)
            for domain in selected_domains
        ],
    )


def _build_domain_rule(usual: DataFrame, domain: Row) -> Rule:
    name = domain.column
    is_closed = domain.aspect == "value"
    forms = usual.where((F.col("column") == name) & (F.col("aspect") == domain.aspect))
    if domain.bytes > _MAX_INLINE_BYTES:
        lookup = Lookup(
            forms.selectExpr("form AS _form", "true AS _is_usual"),
            ["_form"],
            domain.bytes,
        )
        domain_table = DomainTable(name, domain.aspect, lookup)
        check = Check(
            "in_set" if is_closed else "matches", name, quoted(domain_table.flag)
        )
        return Rule(
            check, f"has one of {domain.forms} usual {domain.aspect}s", domain_table
        )
    allowed_forms = sorted(row.form for row in forms.collect())
    if is_closed:
        return Rule(expect.in_set(name, allowed_forms), f"is one of {allowed_forms}")
    return Rule(
        expect.matches(name, shape_pattern(allowed_forms)),
        f"is shaped like one of {allowed_forms}",
    )


def _count_frequent_forms(
    history: DataFrame, string_columns: Sequence[str], size: int
) -> DataFrame:
    """Count each frequent ``form`` by ``column`` and ``aspect`` (value or shape). ``filled`` is the non-null row count."""
    value_counts = (
        history.unpivot([], string_columns, "column", "value")
        .dropna()
        .groupBy("column", "value")
        .count()
    )
    form_counts = materialize(
        value_counts.withColumn("shape", text_shape(F.col("value")))
        .unpivot(["column", "count"], ["value", "shape"], "aspect", "form")
        .groupBy("column", "aspect", "form")
        .agg(F.sum("count").alias("count"))
    )
    # The typical count is the row-weighted mean: the expected frequency of a random row's value or shape.
    typical_count = (F.sum(F.pow("count", 2)) / F.sum("count")).alias("typical")
    column_stats = form_counts.groupBy("column", "aspect").agg(
        typical_count, F.sum("count").alias("filled")
    )
    min_count = F.least(
        F.lit(FREQUENT_SHARE * size),
        F.greatest(SHARE_OF_TYPICAL * F.col("typical"), F.lit(2.0)),
    )
    return materialize(
        Lookup.computed(column_stats, ["column", "aspect"])
        .join(form_counts, "inner")
        .where(F.col("count") >= min_count)
    )
