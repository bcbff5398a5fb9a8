"""Min-hash signatures over sets of integer indices.

Table ``t`` hashes index ``x`` to ``((1 + x) * a_t + b_t) mod 2038074743`` (the hash
family of MLlib's ``MinHashLSH``) and keeps the minimum over the set.  Two sets share
a value in one table with probability equal to their Jaccard similarity.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prime modulus of MLlib's MinHashLSH hash family.
HASH_PRIME = 2038074743
DEFAULT_SEED = 2018
DEFAULT_TABLES = 5


def hash_parameters(tables: int = DEFAULT_TABLES, seed: int = DEFAULT_SEED) -> list[tuple[int, int]]:
    """``tables`` pairs (a, b) with 1 <= a < prime and 0 <= b < prime, fixed by ``seed``."""
    rng = random.Random(seed)
    return [(rng.randrange(1, HASH_PRIME), rng.randrange(0, HASH_PRIME)) for _ in range(tables)]


def signature(indices, params: list[tuple[int, int]]) -> Column:
    """Array of one min-hash per table (null for an empty set)."""
    idx = F.col(indices) if isinstance(indices, str) else indices
    return F.array(*[F.array_min(F.transform(idx, _hash(a, b))) for a, b in params])


def _hash(a: int, b: int):
    def h(x):
        return ((x.cast("long") + 1) * a + b) % HASH_PRIME
    return h
