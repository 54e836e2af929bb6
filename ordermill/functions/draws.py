"""Deterministic, hash-based random values.

Each value is a hash of the seed, a stream name and the row key. Results are therefore stable
across retries and do not depend on row order or on other rows. Streams with different names are
independent of each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42
_FRACTION_BITS = 53


@dataclass(frozen=True)
class KeyedRandom:
    """Deterministic random value generator for rows identified by the ``key`` columns."""

    key: Sequence[str]
    seed: int = DEFAULT_SEED

    def bits(self, name: str) -> Column:
        """Return 64 uniformly distributed bits."""
        return F.xxhash64(F.lit(f"{self.seed}:{name}"), *self.key)

    def fraction(self, name: str) -> Column:
        """Return a uniform random value in [0, 1)."""
        return F.shiftrightunsigned(self.bits(name), 64 - _FRACTION_BITS) / float(
            2**_FRACTION_BITS
        )

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(name) < probability

    def integer(self, name: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        return F.floor(self.fraction(name) * (high - low + 1)) + low

    def choice(self, name: str, values: Sequence) -> Column:
        """Return an element of ``values`` chosen uniformly at random."""
        return F.get(
            F.lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )
