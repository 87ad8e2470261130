"""Joins that keep partitions balanced when join keys are skewed.

A side is broadcast only if its rows fit the session's `spark.sql.autoBroadcastJoinThreshold`.
Otherwise, hot keys are salted. Adaptive query execution alone isn't enough: it doesn't split a
skewed partition when the other side of the join comes directly from an aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, DecimalType, IntegralType

from kerbside.functions.columns import quoted
from kerbside.operators.columns import columns_of_type, summarise
from kerbside.planning import fits_broadcast, has_deterministic_order, is_broadcastable
from kerbside.sources.scratch import materialize, checkpoint

# Fraction of rows sampled to detect hot keys. Affects only partition balance, never the result.
HOT_KEY_PROBE = 0.02
# Target size of a salt bucket, as a fraction of an average shuffle partition.
SALT_BUCKET_SIZE = 0.25
# Stored hot keys must suit any cluster size, so this many salt buckets are divided among them.
STORED_SALT_BUCKETS = 10_000
# Maximum 64-bit words in a Bloom filter. Extra false positives only cause more rows to be shuffled.
BLOOM_WORDS = 2**21

_SALT_COLUMN = "_salt"


def ensure_size_estimate(df: DataFrame) -> DataFrame:
    """Ensure that a filtered or aggregated DataFrame has a usable size estimate.

    The planner assumes such a DataFrame is about as large as its input. If that is too large to
    broadcast, it is materialized so that its actual size determines the join strategy.
    """
    return df if is_broadcastable(df) else materialize(df)


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, keeping the left side's keys and column order.

    With `null_safe`, null keys match each other.
    """
    aliases = {key: f"_right_{key}" for key in on}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"`{key}` {equality_op} `{alias}`" for key, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), expr(condition), how)
    return joined.drop(*aliases.values())


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    spread_by: str | None = None,
    keys_from: DataFrame | None = None,
    hot: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Join rows with potentially skewed keys to a lookup table with few rows per key.

    Args:
        on: join key columns, with the same names and types on both sides.
        how: `left`, `inner`, `left_semi` or `left_anti`.
        null_safe: whether null keys match each other.
        spread_by: a column to salt by, which should vary within a hot key. By default, rows are
            salted by input position, which also distributes exact duplicates but blocks
            predicate pushdown for later filters.
        keys_from: a DataFrame that has the keys of `rows` and is cheaper to scan for hot keys.
        hot: the result of `get_stored_hot_keys` for the first key column, which avoids that scan.
        unique: declares that the lookup has one row per key, so that Spark can eliminate a left
            join from queries that use none of the lookup's columns.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't be joined as {how!r}")
    join_keys = list(on)
    hint = _choose_join_hint(lookup)
    if hint != "broadcast":
        _check_key_types(rows, lookup, on)
        key_source = rows if keys_from is None else keys_from
        n_buckets = (
            _pieces(_sample_hot_keys(key_source, on), on)
            if hot is None
            else _pieces(hot, on[:1])
        )
        if n_buckets is not None:
            salt_hash = xxhash64(spread_by) if spread_by else _deterministic_salt(rows)
            rows, lookup = _salt(rows, lookup, n_buckets, _SALT_COLUMN, salt_hash)
            join_keys.append(_SALT_COLUMN)
    if unique:
        lookup = lookup.dropDuplicates(join_keys)
    return join_on(
        rows, lookup.hint(hint) if hint else lookup, join_keys, how, null_safe
    ).drop(_SALT_COLUMN)


def join_sparse_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Run a left `join_lookup` where few rows match. Both sides should be cheap to scan.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead. Only
    rows that pass the filter are shuffled; the rest bypass the join.
    """
    if fits_broadcast(lookup):
        return join_lookup(rows, lookup, on, null_safe=null_safe)
    candidates, unmatched = split_by_keys(rows, lookup, on)
    joined = join_lookup(candidates, lookup, on, null_safe=null_safe)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches with a Bloom filter of `keys_df`."""
    _check_key_types(rows, keys_df, on)
    n_words = min(keys_df.count() // 4 + 1, BLOOM_WORDS)
    hash_sql = f"xxhash64({', '.join(map(quoted, on))})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_columns = {
        "_word": expr(f"pmod({hash_sql}, {n_words})"),
        "_bits": expr(bitmask),
    }
    bloom_filter = materialize(
        summarise(keys_df.withColumns(bloom_columns), ["_word"], _set="bit_or(_bits)")
    )
    probed = rows.withColumns(bloom_columns).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = expr("(_set & _bits) <=> _bits")
    input_columns = [quoted(name) for name in rows.columns]
    return probed.filter(might_match).select(input_columns), probed.filter(
        ~might_match
    ).select(input_columns)


def join_all_matches(
    rows: DataFrame, matches: DataFrame, on: Sequence[str], unique_rows: bool = False
) -> DataFrame:
    """Run a null-safe left join that handles key skew on either side.

    `unique_rows` declares that keys are unique in `rows`, which skips that side's hot key scan.
    """
    hint = _choose_join_hint(matches)
    if hint == "broadcast":
        return join_on(rows, broadcast(matches), on, "left", null_safe=True)
    _check_key_types(rows, matches, on)
    match_buckets = _pieces(_sample_hot_keys(matches, on), on)
    row_buckets = None if unique_rows else _pieces(_sample_hot_keys(rows, on), on)
    matches = matches.withColumns(
        {"_place": _deterministic_salt(matches), "_matched": lit(True)}
    )
    rows = rows.withColumn(
        "_copied", lit(False) if match_buckets is None else match_buckets > 1
    )
    salt_columns = []
    if row_buckets is not None:
        rows, matches = _salt(
            rows, matches, row_buckets, _SALT_COLUMN, _deterministic_salt(rows)
        )
        salt_columns.append(_SALT_COLUMN)
    if match_buckets is not None:
        matches, rows = _salt(
            matches, rows, match_buckets, "_match_salt", col("_place")
        )
        salt_columns.append("_match_salt")
    matches = matches.hint(hint) if hint else matches
    joined = join_on(rows, matches, [*on, *salt_columns], "left", null_safe=True)
    # A replicated row always has a match, but not necessarily in every salt bucket.
    return joined.filter("_matched OR NOT _copied").drop(
        *salt_columns, "_place", "_matched", "_copied"
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], /, **aggregations: Column | str
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this never moves a group to one task."""
    rows = checkpoint(df)
    return join_lookup(
        rows,
        ensure_size_estimate(summarise(rows, by, **aggregations)),
        by,
        null_safe=True,
    )


def count_hot_keys(
    rows: DataFrame, columns: Sequence[str], previous_counts: DataFrame | None = None
) -> DataFrame:
    """Count each column's hot keys for later joins, merging in `previous_counts` from other rows.

    A column's remaining keys are collapsed into one row, so it has at most `STORED_SALT_BUCKETS` + 1
    rows to store. That row has a null hash and gets no salt buckets, however large its count.
    """
    group_keys = ["key_column", "_key_hash"]
    stack_args = ", ".join(f"'{name}', xxhash64({quoted(name)})" for name in columns)
    sampled = rows.select(*columns).sample(HOT_KEY_PROBE, seed=0)
    key_hashes = sampled.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS ({', '.join(group_keys)})", "1L AS n"
    )
    if previous_counts is not None:
        key_hashes = key_hashes.unionByName(previous_counts.drop("_pieces"))
    counts = summarise(key_hashes, group_keys, n="sum(n)")
    fraction = col("n") * len(columns) / counts.agg(F.sum("n")).scalar()
    n_buckets = when(isnull("_key_hash"), 0).otherwise(
        floor(fraction * STORED_SALT_BUCKETS)
    )
    allocated = counts.withColumn("_pieces", n_buckets)
    masked = allocated.withColumn("_key_hash", expr("if(_pieces > 0, _key_hash, NULL)"))
    return summarise(masked, group_keys, n="sum(n)", _pieces="max(_pieces)")


def get_stored_hot_keys(key_counts: DataFrame, column: str) -> DataFrame:
    """Select one column's hot keys from `count_hot_keys`, in the format `join_lookup` expects."""
    column_counts = key_counts.filter(col("key_column") == column)
    return column_counts.filter("_key_hash IS NOT NULL").select("_key_hash", "_pieces")


def _choose_join_hint(df: DataFrame) -> str | None:
    """Choose a join hint. Without one, Spark would broadcast a side whose size it underestimates."""
    if not is_broadcastable(df):
        return None
    return "broadcast" if fits_broadcast(df) else "merge"


def _sample_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash of each sampled key and the number of salt buckets it needs.

    Bucket counts sum to at most `shuffle partitions / SALT_BUCKET_SIZE`, which bounds both the
    number of hot keys and the replication of lookup rows.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sampled = rows.select(xxhash64(*keys).alias("_key_hash")).sample(
        HOT_KEY_PROBE, seed=0
    )
    counts = sampled.groupBy("_key_hash").count()
    fraction = col("count") / counts.agg(F.sum("count")).scalar()
    return counts.select(
        "_key_hash", floor(fraction * n_partitions / SALT_BUCKET_SIZE).alias("_pieces")
    )


def _pieces(hot: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt bucket count, rounded up to a power of two; None if no key is hot."""
    hashes_by_bucket_count = defaultdict(list)
    for key_hash, n in hot.filter("_pieces > 1").collect():
        hashes_by_bucket_count[1 << (n - 1).bit_length()].append(f"{key_hash}L")
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    cases = [
        f"WHEN {hash_sql} IN ({', '.join(hashes)}) THEN {n}"
        for n, hashes in hashes_by_bucket_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a hash that varies across rows and is stable across task retries.

    Otherwise, losing an executor could drop or duplicate rows. File scans have a deterministic
    order, so row IDs can be used. After a shuffle, only partition IDs and exact values are stable.
    """
    if has_deterministic_order(df):
        return xxhash64(monotonically_increasing_id())
    exact_columns = columns_of_type(df, IntegralType, DecimalType, DateType)
    return xxhash64(spark_partition_id(), *map(quoted, exact_columns))


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    n_buckets: Column,
    salt_column: str,
    salt_hash: Column,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side by `salt_hash`, and replicate the other side once per salt bucket."""
    return (
        skewed_df.withColumn(salt_column, pmod(salt_hash, n_buckets).cast("int")),
        replicated_df.withColumn(salt_column, explode(sequence(lit(0), n_buckets - 1))),
    )


def _check_key_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Require matching join key types, since equal values of different types hash differently."""
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"join keys {list(keys)} must have the same types on both sides"
        )
