"""Deterministic stratified sampling and heavy-hitter detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, expr, lit, shiftrightunsigned, xxhash64

from kerbside.operators.columns import drop_null_keys, summarise
from kerbside.operators.joins import join_lookup, ensure_size_estimate
from kerbside.operators.ranking import top_k


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample `size` rows per group uniformly without replacement, keeping smaller groups whole.

    `weight` is the number of rows that each sampled row represents. Rows are selected by the lowest
    hash of the seed and the unique `key`, so the sample is independent of order and partitioning.
    """
    group_sizes = ensure_size_estimate(summarise(df, by, _n_rows="count(*)"))
    hashed = join_lookup(df, group_sizes, by, null_safe=True, spread_by=key).withColumn(
        "_ticket", shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2.0**53
    )
    # Pre-filter to low hashes to keep the sort small. With this margin, the probability that fewer
    # than `size` rows remain is below 1e-40.
    candidates = hashed.filter(f"_ticket * _n_rows <= {2 * size + 200}")
    sampled = top_k(candidates, size, [asc("_ticket"), asc(key)], by)
    return sampled.select(
        *df.columns, expr(f"_n_rows / least(_n_rows, {size}) AS weight")
    )


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the non-null keys in more than `min_share` of rows, with `n_rows` and `total_rows`.

    The counts are exact. With map-side partial aggregation, a hot key costs no more to shuffle
    than any other.
    """
    non_null = drop_null_keys(df, [key])
    total = summarise(non_null, [], n="count(*)").scalar()
    counts = summarise(non_null, [key], n_rows="count(*)").withColumn(
        "total_rows", total
    )
    return counts.filter(col("n_rows") > col("total_rows") * min_share)
