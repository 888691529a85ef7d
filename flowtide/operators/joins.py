"""Skew-resistant equi-joins using key salting."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from flowtide.runtime import (
    estimate_size_bytes,
    can_broadcast,
    create_literal_df,
    get_parallelism,
    union_all,
)

# Keys with more rows than this are hot and are split into salt buckets of about this size.
ROWS_PER_SALT = 10_000

# Salt only the most frequent keys to bound the size of the broadcast. Any other key accounts for
# less than 0.01% of the rows and is joined without salting.
_MAX_HOT_KEYS = 10_000

# Sample size for hot key detection.
_TARGET_SAMPLE_BYTES = 1 << 30
_MIN_SAMPLE_FRACTION = 0.001


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    lookup_repeats: bool = False,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Join like ``fact_df.join(lookup_df, on, how)``, salting hot keys to mitigate skew.

    A lookup under the broadcast threshold needs no shuffle, so it is joined directly. Otherwise,
    one scan of the join keys detects hot keys, including null. Their fact rows are spread across
    several salts and their lookup rows are replicated for each salt. With ``lookup_repeats``, hot
    keys on the lookup side are salted as well. ``fact_keys`` is an optional DataFrame with the
    same keys as ``fact_df`` that is cheaper to scan.
    """
    if how not in (
        ("inner", "left") if lookup_repeats else ("inner", "left", "semi", "anti")
    ):
        raise ValueError(f"unsupported join type: {how}")
    on = list(on)
    if can_broadcast(lookup_df):
        return fact_df.join(lookup_df, on, how)
    fact_salts = _find_hot_keys(fact_df if fact_keys is None else fact_keys, on)
    lookup_salts = _find_hot_keys(lookup_df, on) if lookup_repeats else {}
    if not fact_salts and not lookup_salts:
        return fact_df.join(lookup_df, on, how)

    salt_counts_df = create_literal_df(
        fact_df.sparkSession,
        [
            (k, fact_salts.get(k, 1), lookup_salts.get(k, 1))
            for k in {*fact_salts, *lookup_salts}
        ],
        "_key bigint, _fact_salts int, _lookup_salts int",
    )
    left_df = _add_salt_columns(
        fact_df, on, salt_counts_df, own="_fact_salt", other="_lookup_salt"
    )
    right_df = _add_salt_columns(
        lookup_df, on, salt_counts_df, own="_lookup_salt", other="_fact_salt"
    )
    salt_columns = ["_fact_salt", "_lookup_salt"]
    joined_df = left_df.join(
        right_df.withColumn("_found", lit(True)), [*on, *salt_columns], how
    )
    if how == "left" and lookup_salts:
        # A replicated fact row can match under one salt but not another, so unmatched rows for
        # these keys come from a separate anti join.
        is_replicated = _hash_join_key(on).isin(list(lookup_salts))
        lookup_keys_df = lookup_df.filter(is_replicated).select(on).distinct()
        unmatched_df = lookup_join(
            fact_df.filter(is_replicated), lookup_keys_df, on, "anti"
        )
        joined_df = union_all(
            [joined_df.filter(col("_found") | ~is_replicated), unmatched_df]
        )
    return joined_df.drop("_found", *salt_columns)


def _find_hot_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to its number of salts.

    Counts are sampled for large inputs. They affect only partitioning, not the join result.
    """
    fraction = min(
        max(
            _TARGET_SAMPLE_BYTES / max(estimate_size_bytes(df), 1), _MIN_SAMPLE_FRACTION
        ),
        1,
    )
    keys_df = df.select(_hash_join_key(on).alias("_key"))
    counts_df = (
        (keys_df.sample(fraction, seed=0) if fraction < 1 else keys_df)
        .groupBy("_key")
        .count()
    )
    rows_per_salt = ROWS_PER_SALT * fraction
    max_salts = 4 * get_parallelism(df.sparkSession)
    hot_keys_df = counts_df.filter(f"count > {rows_per_salt}").orderBy(
        desc("count"), "_key"
    )
    return {
        key: min(ceil(n / rows_per_salt), max_salts)
        for key, n in hot_keys_df.take(_MAX_HOT_KEYS)
    }


def _add_salt_columns(
    df: DataFrame, on: Sequence[str], salt_counts_df: DataFrame, own: str, other: str
) -> DataFrame:
    """Assign each row a salt in column ``own`` and replicate it for every salt in ``other``."""
    # The partition ID spreads duplicate rows across salts and, unlike a random number, is stable
    # across task retries.
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    return (
        df.withColumn("_key", _hash_join_key(on))
        .join(broadcast(salt_counts_df), "_key", "left")
        .withColumn(own, pmod(row_hash, expr(f"coalesce({own}s, 1)")).cast("int"))
        .withColumn(other, expr(f"explode(sequence(0, coalesce({other}s, 1) - 1))"))
        .drop(*salt_counts_df.columns)
    )


def _hash_join_key(on: Sequence[str]) -> Column:
    """Hash the join key as strings so both sides match even if their integer types differ."""
    return xxhash64(*(col(name).cast("string") for name in on))
