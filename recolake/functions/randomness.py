"""Deterministic pseudorandom values derived from key hashes.

Unlike `rand`, a hash does not depend on row order, file layout or task retries, so the same
input always produces the same value.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

SEED = 42
_UNIFORM_BITS = 53
_SHUFFLE_PASSES = 6


def draw(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a pseudorandom 64-bit integer determined by the keys and the seed."""
    return xxhash64(lit(seed), *keys)


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    return (
        shiftrightunsigned(draw(*keys, seed=seed), 64 - _UNIFORM_BITS)
        / 2.0**_UNIFORM_BITS
    )


def shuffle_positions(
    df: DataFrame, position_col: str, size: int, key_col: str, seed: int = SEED
) -> DataFrame:
    """Apply a pseudorandom permutation of 0..size-1, keyed by `key_col`, to `position_col`.

    Positions 0, 1, 2, ... become samples without replacement, and the permutation is never
    materialized. Each pass applies a Feistel round over the largest perfect square that fits in
    the range and then rotates the whole range. Both operations are bijective.
    """
    radix = math.isqrt(size)
    current = col(position_col)
    high = floor(current / radix)
    low = current % radix
    for step in range(_SHUFFLE_PASSES):
        offset = pmod(draw(key_col, lit(step), low, seed=seed), radix)
        mixed = when(
            current < radix * radix, low * radix + (high + offset) % radix
        ).otherwise(current)
        rotation = pmod(draw(key_col, lit(step), seed=seed), size)
        df = df.withColumn(position_col, (mixed + rotation) % size)
    return df


def unshuffle_positions(
    df: DataFrame, position_col: str, size: int, key_col: str, seed: int = SEED
) -> DataFrame:
    """Invert `shuffle_positions`, mapping each position to its index in the sampling order."""
    radix = math.isqrt(size)
    current = col(position_col)
    low = floor(current / radix)
    mixed = current % radix
    for step in reversed(range(_SHUFFLE_PASSES)):
        rotation = pmod(draw(key_col, lit(step), seed=seed), size)
        high = pmod(
            mixed - pmod(draw(key_col, lit(step), low, seed=seed), radix), radix
        )
        df = df.withColumn(position_col, pmod(current - rotation, size)).withColumn(
            position_col,
            when(current < radix * radix, high * radix + low).otherwise(current),
        )
    return df
