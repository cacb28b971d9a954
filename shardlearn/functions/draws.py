"""Deterministic random values derived from a hash of a seed, a purpose and a row's key.

Unlike ``rand()``, they are independent of row order and partitioning, so reruns and task retries produce
the same values. The purpose acts as a salt: different purposes give independent values for the same key.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shardlearn.kernels.arrow import to_list_array, to_matrix


def random_bits(seed: int, purpose: str, *key: Column | str) -> Column:
    """Return 64 pseudorandom bits."""
    return F.xxhash64(F.lit(f"{seed}:{purpose}"), *key)


def uniform(seed: int, purpose: str, *key: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(seed, purpose, *key), 11) / float(2**53)


def random_below(
    limit: Column | int, seed: int, purpose: str, *key: Column | str
) -> Column:
    """Return a uniformly distributed integer from 0 to ``limit - 1``."""
    return F.pmod(random_bits(seed, purpose, *key), F.lit(limit))


def sample_without_replacement(n: int, population: Column, bits: Column) -> Column:
    """Uniformly sample ``n`` distinct integers below ``population``, in random order.

    Draw ``i`` selects from the remaining ``population - i`` values, so the cost does not grow with the
    population. Skipping already sampled values is done in NumPy because it is slow in SQL lambdas.
    """

    @F.arrow_udf("array<bigint>")
    def without_replacement(draws: pa.Array) -> pa.Array:
        samples = to_matrix(draws, n, "int64").T.copy()
        for i in reversed(range(n - 1)):
            samples[i + 1 :] += samples[i + 1 :] >= samples[i]
        return to_list_array(samples.T)

    draw_indices = F.sequence(F.lit(0), F.lit(n - 1))
    return without_replacement(
        F.transform(draw_indices, lambda i: F.pmod(F.xxhash64(bits, i), population - i))
    )
