"""Subtotals at several grouping levels, each with an exact count of distinct entities.

`count(DISTINCT ...)` under a cube copies every row once per level and shuffles all the copies.
Instead, each entity's rows are sorted once per hierarchy, and its first row in each group is
flagged. The flags are additive, so all levels roll up from a small table of finest-grain totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, struct

from kerbside.functions.columns import alias_expressions
from kerbside.operators.columns import summarise


def subtotals(
    df: DataFrame,
    entity: str,
    hierarchies: Sequence[Sequence[str]],
    measures: Sequence[str],
    traits: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures` and count distinct entities (`n_distinct`) at every grouping level.

    Args:
        df: rows pre-aggregated by entity and dimensions, so that each entity has at most one
            row per finest-grain group.
        hierarchies: lists of dimensions. Every prefix is a level, including the empty prefix.
        traits: dimensions with one value per entity. Each level is computed with and without them.

    `rolled_up` is a bitmask of the dimensions a level omits; the first is the most significant bit.
    """
    flag_cols: dict[frozenset[str], str] = {}
    for hierarchy in hierarchies:
        window = Window.partitionBy(entity).orderBy(*hierarchy)
        first_row_flags = {}
        for depth in range(len(hierarchy) + 1):
            level = frozenset(hierarchy[:depth])
            if level not in flag_cols:
                flag_cols[level] = f"_first_{len(flag_cols)}"
                key_changed = [
                    f"NOT {name} <=> _before.{name}" for name in hierarchy[:depth]
                ]
                is_first = " OR ".join(["_before IS NULL", *key_changed])
                first_row_flags[flag_cols[level]] = expr(f"int({is_first})")
        df = df.withColumn("_before", lag(struct(*hierarchy)).over(window))
        df = df.withColumns(first_row_flags)

    dimensions = [
        *dict.fromkeys(name for cols in hierarchies for name in cols),
        *traits,
    ]
    sums = {name: f"sum({name})" for name in (*measures, *flag_cols.values())}
    base_totals = summarise(df, dimensions, **sums)

    grouping_sets, count_cases = [], []
    for level, flag_col in flag_cols.items():
        for trait_cols in (
            cols for n in range(len(traits) + 1) for cols in combinations(traits, n)
        ):
            grouping_sets.append(
                [name for name in dimensions if name in level or name in trait_cols]
            )
            bits = "".join(
                "0" if name in grouping_sets[-1] else "1" for name in dimensions
            )
            count_cases.append(f"WHEN {int(bits, 2)} THEN {flag_col}")
    totals = base_totals.groupingSets(grouping_sets, *dimensions).agg(
        *alias_expressions(rolled_up="int(grouping_id())", **sums)
    )
    n_distinct = f"CASE rolled_up {' '.join(count_cases)} END"
    return totals.select(
        "rolled_up", *dimensions, *measures, *alias_expressions(n_distinct=n_distinct)
    )
