"""Text normalization and matching functions."""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to strip from an email address, and the domain pattern a valid address must contain.
INVALID_EMAIL_CHAR_PATTERN = r"[^a-z0-9@._-]"
EMAIL_DOMAIN_PATTERN = r"@[^@]+\.[^@]+"
# Most addresses are already normalized, and checking is several times cheaper than rewriting them.
_NORMALIZED_EMAIL_PATTERN = r"\A[a-z0-9._-]*+@[a-z0-9._-]*+\z"

# Maps lowercase accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x180))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


def normalize_email(email: Column) -> Column:
    """Lowercase an email address, remove whitespace and other invalid characters, and collapse repeated ``@``."""
    normalized = F.regexp_replace(
        F.regexp_replace(F.lower(email), INVALID_EMAIL_CHAR_PATTERN, ""), "@+", "@"
    )
    return F.when(email.rlike(_NORMALIZED_EMAIL_PATTERN), email).otherwise(normalized)


def has_email_domain(email: Column) -> Column:
    """Return whether a normalized email address contains a domain. Null input yields false, not null."""
    return email.isNotNull() & email.rlike(EMAIL_DOMAIN_PATTERN)


def strip_accents(text: Column) -> Column:
    """Lowercase text and remove accents, handling both precomposed characters and combining marks."""
    translated = F.translate(
        F.lower(text),
        "".join(_UNACCENTED_LETTERS),
        "".join(_UNACCENTED_LETTERS.values()),
    )
    return F.regexp_replace(translated, r"\p{M}", "")


def match_canonical_code(value: Column, codes: Sequence[str]) -> Column:
    """Return the code matching ``value``, or null, ignoring surrounding spaces, case and Unicode composition."""
    normalized = F.lower(F.trim(value))
    for letter in sorted(set("".join(codes).lower())):
        decomposed = unicodedata.normalize("NFD", letter)
        if decomposed != letter:
            normalized = F.replace(normalized, F.lit(decomposed), F.lit(letter))
    code_lookup = F.create_map(
        *[F.lit(form) for code in codes for form in (code.lower(), code)]
    )
    return F.try_element_at(code_lookup, normalized)
