"""Entity resolution: find accounts that belong to the same person.

Two names are a *fuzzy match* if they are equal after deleting at most one character from each, which
covers a deletion, insertion, substitution or transposition. A name match alone is weak evidence, so the
accounts must also share both the email local part and the city, or just one of these attributes if its
combination with the name is too rare to occur by chance. Accounts are grouped by these match keys
and are never compared pairwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.columns import all_of
from ordermill.functions.text import strip_accents
from ordermill.operators.components import connected_components, build_star_edges
from ordermill.operators.lookup import Lookup
from ordermill.schema import CUSTOMER_ATTRIBUTES
from ordermill.sources.scratch import materialize, materialize_with_metrics


def match_accounts(accounts: DataFrame, max_false_matches: float = 0.01) -> DataFrame:
    """Return matched accounts with their cluster's minimum id (``person_id``) and size (``accounts``).

    ``max_false_matches`` bounds the expected number of similarly named accounts that share an attribute by chance.
    """
    components = connected_components(
        build_star_edges(
            _build_match_keys(accounts, max_false_matches), "customer_id", "evidence"
        )
    )
    matched = materialize(components.withColumnRenamed("node", "customer_id"))
    clusters = matched.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), F.count("*").alias("accounts")
    )
    return (
        Lookup.computed(clusters, ["component"])
        .join(matched)
        .join(accounts, "customer_id")
        .select("customer_id", "person_id", "accounts", *CUSTOMER_ATTRIBUTES)
    )


def _normalize_text(text: Column) -> Column:
    """Normalize case and strip accents and non-alphanumeric characters. Return null if the result is empty."""
    return F.nullif(
        F.regexp_replace(strip_accents(text), r"[^\p{L}\p{N}]", ""), F.lit("")
    )


def _hash_columns(*columns: str) -> Column:
    """Hash the columns into a fixed-size key. Return null if any of them is null."""
    hash_key = F.struct(
        F.lit(len(columns) > 1).alias("is_double"),
        F.xxhash64(F.lit(columns[0]), *columns).alias("hash"),
    )
    return F.when(all_of(map(F.isnotnull, columns)), hash_key)


def generate_name_variants(accounts: DataFrame) -> DataFrame:
    """Replace ``name`` with a ``variant`` hash, with one row for the full name and each single-character deletion.

    A string's hash is the XOR of its (character, position) hashes. A deletion shifts all later characters left
    by one, so a cumulative XOR yields every variant at a cost linear in the length of the name.
    """
    # The trailing null hashes to zero, so deleting it yields the original name.
    exploded = F.posexplode(F.array_append(F.split("name", ""), F.lit(None))).alias(
        "place", "letter"
    )
    other_cols = accounts.drop("name").columns
    chars = accounts.repartition("customer_id").select(*other_cols, exploded)
    char_hash, shifted_hash = (
        F.expr(f"IF(letter IS NULL, 0L, xxhash64(letter, place - {shift}))")
        for shift in (0, 1)
    )
    window = Window.partitionBy("customer_id").orderBy("place")
    shifted_xor = F.bit_xor(shifted_hash).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_xor = F.bit_xor(char_hash.bitwiseXOR(shifted_hash)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    variant = shifted_xor.bitwiseXOR(prefix_xor).bitwiseXOR(char_hash).alias("variant")
    is_new_variant = ~F.lag("letter").over(window).eqNullSafe(F.col("letter"))
    return (
        chars.select(*other_cols, variant, is_new_variant.alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _build_match_keys(accounts: DataFrame, max_false_matches: float) -> DataFrame:
    """Return each account's (name variant, attribute) pairs that are selective enough to use as match keys."""
    normalized = accounts.select(
        "customer_id",
        _normalize_text(F.col("customer_name")).alias("name"),
        _normalize_text(
            F.regexp_extract("customer_email", "^(.*?)(?:@| at )", 1)
        ).alias("mailbox"),
        _normalize_text(F.concat("customer_city", "customer_state")).alias("town"),
    )
    normalized, metrics = materialize_with_metrics(normalized, accounts=F.count("*"))
    attribute_hashes = [
        _hash_columns("mailbox"),
        _hash_columns("town"),
        _hash_columns("mailbox", "town"),
    ]
    normalized = normalized.select(
        "customer_id", "name", F.array(*attribute_hashes).alias("traits")
    )
    variants = materialize(generate_name_variants(normalized))
    variant_lookup = _build_shared_value_lookup(variants, "variant", "namesakes")
    attribute_lookup = _build_shared_value_lookup(
        normalized.select(F.explode("traits").alias("trait")).dropna(),
        "trait",
        "neighbours",
    )

    candidates = attribute_lookup.join(
        variant_lookup.join(variants, "inner").withColumn("trait", F.explode("traits")),
        "inner",
    )
    expected_false_matches = F.col("namesakes") * (
        F.col("neighbours") / max(metrics["accounts"] - 1, 1)
    )
    match_keys = candidates.where(
        F.col("trait.is_double") | (expected_false_matches <= max_false_matches)
    )
    return materialize(
        match_keys.select("customer_id", F.struct("variant", "trait").alias("evidence"))
    )


def _build_shared_value_lookup(df: DataFrame, key_col: str, count_col: str) -> Lookup:
    duplicate_counts = df.groupBy(key_col).agg((F.count("*") - 1).alias(count_col))
    return Lookup.computed(duplicate_counts.where(F.col(count_col) > 0), [key_col])
