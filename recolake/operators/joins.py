"""Skew-aware joins that broadcast only after a size check and otherwise salt hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from recolake.operators.sizing import fits_broadcast, find_hot_keys, with_salt_counts
from recolake.sources.scratch import materialize


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is within the broadcast size limit."""
    return broadcast(df) if fits_broadcast(df) else df


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join `df` to `keys_df`. Assumes `df` has few rows per key."""
    return df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")


def join_lookup(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed `facts_df` to a `lookup_df` with few rows per key.

    A small lookup is broadcast to avoid shuffling the facts. Otherwise both sides are shuffled:
    each hot key is salted across as many tasks as it needs, and only the lookup rows for hot keys
    are replicated. `how` may be an inner join or any left join. Both inputs may be read twice.
    """
    if fits_broadcast(lookup_df):
        return facts_df.join(broadcast(lookup_df), key, how)
    return join_salted(facts_df, lookup_df, key, how)


def join_salted(
    facts_df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup` without the broadcast check, for lookups that grow with the facts."""
    facts_df, lookup_df = _salt_hot_keys(
        facts_df, lookup_df, key, find_hot_keys(facts_df, key), "_salt"
    )
    return facts_df.join(lookup_df.drop("_pieces"), [key, "_salt"], how).drop("_salt")


def join_details(results_df: DataFrame, details_df: DataFrame, key: str) -> DataFrame:
    """Run a left `join_lookup` for expensive-to-compute results that may match few detail rows."""
    if fits_broadcast(details_df):
        return results_df.join(broadcast(details_df), key, "left")
    results_df = materialize(results_df)
    matched_details_df = materialize(
        filter_by_keys(details_df, results_df.select(key).distinct())
    )
    return join_lookup(results_df, matched_details_df, key, "left")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner or left join that handles key skew on either or both sides."""
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    left_hot_keys_df = find_hot_keys(left, key)
    right_hot_keys_df = find_hot_keys(right.dropna(subset=key), key)
    left, right = _salt_hot_keys(left, right, key, left_hot_keys_df, "_left_salt")
    right, left = _salt_hot_keys(
        right.drop("_pieces"), left, key, right_hot_keys_df, "_right_salt"
    )
    joined_df = left.join(
        right.withColumn("_matched", lit(True)), [key, "_left_salt", "_right_salt"], how
    )
    # A replicated left row always has a match, but maybe not for every salt. Drop unmatched copies.
    keep_row = col("_matched") | (col("_pieces") == 1)
    return joined_df.where(keep_row).drop(
        "_left_salt", "_right_salt", "_pieces", "_matched"
    )


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    key: str,
    hot_keys_df: DataFrame | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in `skewed_df` and replicate matching `other_df` rows for every salt."""
    if hot_keys_df is None:
        default_salt_cols = {salt_col: lit(0), "_pieces": lit(1)}
        return skewed_df.withColumn(salt_col, lit(0)), other_df.withColumns(
            default_salt_cols
        )
    # The partition ID spreads out duplicate rows and, unlike `rand`, is stable across task retries.
    salt = pmod(xxhash64(spark_partition_id(), *skewed_df.columns), col("_pieces"))
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    return (
        with_salt_counts(skewed_df, key, hot_keys_df)
        .withColumn(salt_col, salt)
        .drop("_pieces"),
        with_salt_counts(other_df, key, hot_keys_df).withColumn(salt_col, all_salts),
    )
