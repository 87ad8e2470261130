"""Key and not-null constraint checks. They report violations rather than filtering them out.

Parquet enforces no constraints, so these checks replace the ones a database would provide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from kerbside.functions.columns import quoted
from kerbside.operators.columns import (
    distinct_rows,
    drop_null_keys,
    summarise,
    unpivot_columns,
)
from kerbside.operators.joins import join_lookup, ensure_size_estimate


class ConstraintError(Exception):
    """Raised when data about to be published violates a constraint."""


def any_null_sql(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any of the columns is null."""
    return "(" + " OR ".join(f"{quoted(name)} IS NULL" for name in columns) + ")"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its `n_rows`. Null is treated as a regular key value."""
    return summarise(df, keys, n_rows="count(*)").filter("n_rows > 1")


def has_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row whose `has_duplicates` is true if any key occurs more than once."""
    return summarise(find_duplicate_keys(df, keys), [], has_duplicates="count(*) > 0")


def count_unmatched_rows(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], value_col: str = "name"
) -> DataFrame:
    """Return one row with `n_unmatched`, the count of null `value_col` values after a left join.

    Keys are matched null-safely. The result is derived from per-key counts, so no join is run.
    """
    columns = [quoted(name) for name in keys]
    left = df.selectExpr(*columns, "true AS is_row", "false AS is_blank")
    right = lookup.selectExpr(*columns, "false", any_null_sql([value_col]))
    nulls_per_row = "if(bool_and(is_row), 1, count_if(is_blank))"
    per_key = summarise(
        left.union(right), columns, n=f"count_if(is_row) * {nulls_per_row}"
    )
    return summarise(per_key, [], n_unmatched="coalesce(sum(n), 0)")


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate or null primary key value with its `n_rows`."""
    return summarise(df, keys, n_rows="count(*)").filter(
        f"n_rows > 1 OR {any_null_sql(keys)}"
    )


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate or null key with its `n_rows` and distinct row count (`n_versions`).

    The key columns are checked first, so only the violating rows are compared in full.
    """
    invalid_keys = ensure_size_estimate(find_invalid_keys(df, keys).select(*keys))
    versions = _count_duplicates(
        join_lookup(df, invalid_keys, keys, "left_semi", null_safe=True)
    )
    return summarise(versions, keys, n_rows="sum(n_copies)", n_versions="count(*)")


def deduplicate_and_flag_conflicts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows, adding `n_copies` and flagging different rows with a key as `conflicting`
    when they share it.

    Null keys never conflict. Rows with a unique key skip the full-row aggregation.
    """
    invalid_keys = ensure_size_estimate(find_invalid_keys(df, keys).select(*keys))
    valid_rows = join_lookup(df, invalid_keys, keys, "left_anti", null_safe=True)
    invalid_rows = join_lookup(df, invalid_keys, keys, "left_semi", null_safe=True)
    versions = ensure_size_estimate(_count_duplicates(invalid_rows))
    conflicts = ensure_size_estimate(
        find_duplicate_keys(drop_null_keys(versions, keys), keys)
    )
    flagged = join_lookup(versions, conflicts, keys).withColumn(
        "conflicting", isnotnull("n_rows")
    )
    unflagged = valid_rows.selectExpr("*", "1L AS n_copies", "false AS conflicting")
    return unflagged.unionByName(flagged.drop("n_rows"))


def not_null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each required column (`variable`) that has nulls, with its null count (`n_rows`)."""
    null_counts = summarise(
        df, [], **{name: f"count_if({any_null_sql([name])})" for name in columns}
    )
    return unpivot_columns(null_counts, values_to="n_rows").filter("n_rows > 0")


def foreign_key_violations(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows whose key is missing from the parent. As in SQL, null keys are allowed."""
    parent_keys = ensure_size_estimate(distinct_rows(parent, keys))
    return join_lookup(drop_null_keys(child, keys), parent_keys, keys, "left_anti")


def key_coverage(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `n_child` and `n_parent` row counts for each key on either side, including null.

    Both sides are counted in one aggregation, which avoids a join that hot keys could skew.
    """
    child_keys = child.selectExpr(*map(quoted, keys), "true AS is_child")
    parent_keys = parent.selectExpr(*map(quoted, keys), "false AS is_child")
    return summarise(
        child_keys.unionByName(parent_keys),
        keys,
        n_child="count_if(is_child)",
        n_parent="count_if(NOT is_child)",
    )


def _count_duplicates(df: DataFrame) -> DataFrame:
    return summarise(df, [quoted(name) for name in df.columns], n_copies="count(*)")
