"""Pairwise Pearson and Spearman correlations between columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, expr, inline, lit, struct

from kerbside.functions.aggregates import correlation
from kerbside.functions.columns import alias_expressions, quoted
from kerbside.operators.columns import summarise, unpivot_columns
from kerbside.operators.joins import join_lookup
from kerbside.operators.ranking import with_running_totals
from kerbside.sources.scratch import materialize


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair: `variable_a`, `variable_b`, `n`, `pearson` and `spearman`.

    Each pair uses the rows where both columns are non-null, and ranks within those rows; ties get
    their average rank. Both coefficients are null if either column is constant over those rows.
    """
    aliases = {f"c{index}": name for index, name in enumerate(columns)}
    aliased = df.select(
        *alias_expressions(**{alias: quoted(name) for alias, name in aliases.items()})
    )
    pearson_df = _aggregate_column_pairs(
        aliased.selectExpr(*(f"double({alias}) AS {alias}" for alias in aliases)),
        aliases,
        lambda a, b: alias_expressions(n=f"count({a}, {b})", pearson=correlation(a, b)),
    )
    spearman_df = _aggregate_column_pairs(
        _with_pairwise_ranks(aliased),
        aliases,
        lambda a, b: alias_expressions(
            spearman=correlation(f"{a}_among_{b}", f"{b}_among_{a}")
        ),
    )
    return pearson_df.join(broadcast(spearman_df), ["variable_a", "variable_b"])


def _aggregate_column_pairs(
    df: DataFrame,
    aliases: Mapping[str, str],
    build_aggregates: Callable[[str, str], list[Column]],
) -> DataFrame:
    """Compute one row of statistics per column pair in a single aggregation."""
    pairs = []
    for a, b in combinations(aliases, 2):
        names = alias_expressions(
            variable_a=lit(aliases[a]), variable_b=lit(aliases[b])
        )
        pairs.append(struct(*names, *build_aggregates(a, b)))
    return summarise(df, [], pairs=array(*pairs)).select(inline("pairs"))


def _with_pairwise_ranks(df: DataFrame) -> DataFrame:
    """Add `<a>_among_<b>`: the rank of column a's value among the rows where b is non-null.

    Only distinct values are sorted; their ranks are then joined back to the rows.
    """
    columns = df.columns
    non_null_flags = {
        f"has_{name}": expr(f"int({name} IS NOT NULL)") for name in columns
    }
    unpivoted = unpivot_columns(
        df.withColumns(non_null_flags), keep=list(non_null_flags)
    )
    counts = summarise(
        unpivoted.filter("value IS NOT NULL"),
        ["variable", "value"],
        **{flag: f"sum({flag})" for flag in non_null_flags},
    )
    ranks = materialize(
        with_running_totals(counts, list(non_null_flags), ["value"], ["variable"])
    )
    ranked = df
    for name, dtype in df.dtypes:
        mean_ranks = [
            f"running_has_{other} - (has_{other} - 1) / 2 AS {name}_among_{other}"
            for other in columns
            if other != name
        ]
        lookup = ranks.filter(f"variable = '{name}'").selectExpr(
            f"try_cast(value AS {dtype}) AS {name}", *mean_ranks
        )
        ranked = join_lookup(ranked, lookup, [name], keys_from=df)
    return ranked
