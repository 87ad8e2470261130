"""Deduplication and upserts for versioned records, and incremental updates of their totals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, max_by, struct

from kerbside.functions.columns import alias_expressions
from kerbside.operators.columns import summarise
from kerbside.operators.joins import join_on, ensure_size_estimate
from kerbside.planning import is_broadcastable
from kerbside.sources.scratch import materialize

# Maximum id ranges pushed down to a scan, and the number of equal-width buckets used to find them.
_ID_RANGES, _ID_CELLS = 32, 4096


class IncomingKeys(NamedTuple):
    """The distinct keys of an incoming batch, and a SQL range predicate that covers them."""

    keys: DataFrame
    in_range: str


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to `order_by`. Nulls sort as oldest.

    This aggregates rather than ranks, so each task shuffles one row per key however many
    versions it holds.
    """
    value_cols = [name for name in df.columns if name not in key]
    latest = summarise(df, key, _row=max_by(struct(*value_cols), struct(*order_by)))
    return latest.select(*key, "_row.*").select(*df.columns)


def get_incoming_keys(
    existing: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> IncomingKeys:
    """Compute the keys and range predicate for `filter_by_incoming_keys`, so they can be reused.

    Ids tend to grow with time, so filtering on the incoming id ranges lets the scan skip most
    files. The first key column must be an integer.
    """
    keys = incoming.select(*key).distinct()
    if is_broadcastable(existing):
        return IncomingKeys(keys, "true")
    keys = materialize(keys)
    ranges = [
        f"{key[0]} BETWEEN {low} AND {high}" for low, high in _id_ranges(keys, key[0])
    ]
    return IncomingKeys(keys, " OR ".join(ranges) or "false")


def filter_by_incoming_keys(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    incoming_keys: IncomingKeys | None = None,
) -> DataFrame:
    """Return the rows of a large table whose key appears in a much smaller incoming batch.

    Pass the result of `get_incoming_keys` as `incoming_keys` to avoid recomputing it.
    """
    keys, in_range = incoming_keys or get_incoming_keys(existing, incoming, key)
    return join_on(existing.filter(in_range), keys, key, "left_semi")


def _id_ranges(df: DataFrame, column: str) -> list[tuple[int, int]]:
    """Cover the ids with ranges that skip the widest gaps, so one old id barely widens the scan."""
    ids = df.selectExpr(f"{column} AS id").filter("id IS NOT NULL")
    min_id, max_id = ids.select(F.min("id"), F.max("id")).first()
    if min_id is None:
        return []
    bucket = expr(f"id DIV {(max_id - min_id) // _ID_CELLS + 1}")
    buckets = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min("id"), F.max("id")).collect()
    )
    widest_gaps = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = [0, *sorted(widest_gaps[: _ID_RANGES - 1]), len(buckets)]
    return [(buckets[start][0], buckets[end - 1][1]) for start, end in pairwise(splits)]


def compute_upserts(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    incoming_keys: IncomingKeys | None = None,
) -> DataFrame:
    """Return the latest incoming record for each key, if it is newer than all existing versions.

    `previous` holds the row it replaces, or null for a new key. Duplicates and stale versions are
    ignored, so the outcome doesn't depend on how records are ordered, replayed or batched.
    The result is materialized because every caller reads it several times. See
    `filter_by_incoming_keys` for `incoming_keys`.
    """
    current = get_latest_records(
        filter_by_incoming_keys(existing, incoming, key, incoming_keys), key, order_by
    )
    previous = current.select(*key, *alias_expressions(previous="struct(*)"))
    joined = join_on(get_latest_records(incoming, key, order_by), previous, key, "left")
    is_newer = struct(*order_by) > struct(*(f"previous.{name}" for name in order_by))
    return materialize(joined.filter(isnull("previous") | is_newer))


def aggregate_totals(
    df: DataFrame, by: Sequence[str], measures: Sequence[str], sign: str = "1"
) -> DataFrame:
    """Compute `n_rows` per group, plus each decimal measure's sum `total_<m>` and count `n_<m>`.

    These aggregates can be merged exactly. The non-null count is kept so that a total can revert
    to null when its last value is retracted. `sign` is a SQL expression: -1 retracts a row.
    """
    totals = {"n_rows": f"sum({sign})"}
    for name in measures:
        scale = df.schema[name].dataType.scale
        totals[f"total_{name}"] = f"sum(CAST({name} * {sign} AS decimal(38,{scale})))"
        totals[f"n_{name}"] = f"sum(nvl2({name}, {sign}, 0))"
    return summarise(df, by, **totals)


def compute_total_deltas(
    changes: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Turn `compute_upserts` output into `aggregate_totals` deltas: new minus replaced versions."""
    columns = [*by, *measures]
    added = changes.selectExpr(*columns, "1 AS _sign")
    retracted = changes.filter("previous IS NOT NULL").selectExpr(
        *(f"previous.{name}" for name in columns), "-1 AS _sign"
    )
    return aggregate_totals(added.unionByName(retracted), by, measures, "_sign")


def apply_total_deltas(
    existing: DataFrame, deltas: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the updated totals for each group in `deltas`, with its existing row as `previous`.

    Groups without a delta are not returned, and are not shuffled if `deltas` is small.
    """
    deltas = ensure_size_estimate(deltas)
    affected = existing.join(deltas.select(*by), list(by), "left_semi")
    joined = join_on(
        deltas,
        affected.select(*by, *alias_expressions(previous="struct(*)")),
        by,
        "left",
    )
    dtypes = dict(deltas.dtypes)

    def add_delta(column: str) -> str:
        return f"CAST(coalesce(previous.{column}, 0) + coalesce({column}, 0) AS {dtypes[column]})"

    sums = {"n_rows": add_delta("n_rows")}
    for name in measures:
        sums[f"total_{name}"] = (
            f"if({add_delta(f'n_{name}')} > 0, {add_delta(f'total_{name}')}, NULL)"
        )
        sums[f"n_{name}"] = add_delta(f"n_{name}")
    return joined.select(*by, *alias_expressions(**sums), "previous")
