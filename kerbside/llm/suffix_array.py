"""Distributed suffix array over integer sequences, built using only DataFrame operations.

`sequences` has a unique, non-negative `sequence` id and an array of non-negative `symbols`. Each
sequence gets a unique end sentinel, so common prefixes never cross sequence boundaries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    lag,
    lead,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from kerbside.operators.joins import join_lookup
from kerbside.operators.ranking import with_running_totals
from kerbside.sources.scratch import materialize


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Build a suffix array by prefix doubling (Manber and Myers).

    A suffix's rank is the number of suffixes that sort before it on their first `depth` symbols.
    Each iteration doubles the depth by breaking ties on the rank `depth` positions ahead. Sequences
    with no remaining ties are excluded from later iterations.

    Returns:
        One row per suffix with `sequence`, `offset`, zero-based `rank` and `depth`, the comparison
        depth at which the suffix was distinguished from its predecessor in rank order.
    """
    by_sequence = Window.partitionBy("sequence")
    suffixes = sequences.selectExpr(
        "sequence",
        "posexplode(symbols) AS (offset, next)",
        "0L AS rank",
        "1 AS depth",
        "true AS tied",
    )
    resolved, depth = [], 1
    while True:
        pairs = suffixes.filter("tied").groupBy("rank", "next").count()
        pairs = with_running_totals(pairs, ["count"], order=["next"], by=["rank"])
        reranked = join_lookup(
            suffixes, pairs, ["rank", "next"], spread_by="sequence"
        ).selectExpr(
            "sequence",
            "offset",
            "rank + coalesce(running_count - count, 0) AS rank",
            f"if(running_count > count, {depth}, depth) AS depth",
            "coalesce(count > 1, false) AS tied",
        )
        next_rank = lead("rank", depth).over(by_sequence.orderBy("offset"))
        sentinel = -1 - col("sequence")
        columns = {
            "next": coalesce(next_rank, sentinel),
            "open": F.max("tied").over(by_sequence),
        }
        materialized = materialize(reranked.withColumns(columns))
        resolved.append(
            materialized.filter("NOT open").select(
                "sequence", "offset", "rank", "depth"
            )
        )
        suffixes = materialized.filter("open")
        depth = 2 * depth
        if suffixes.isEmpty():
            return reduce(DataFrame.unionByName, resolved)


def with_lcp(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Add `lcp`, the length of each suffix's longest common prefix with its predecessor by rank.

    `suffixes` is the output of `build_suffix_array`. If two adjacent suffixes remain adjacent after
    dropping their first symbol, their LCP decreases by one (Kasai et al.). Only the head of each
    such chain is compared, and only up to its `depth`, which keeps the cost near linear even when a
    sequence is one long repeat.
    """
    previous = suffixes.selectExpr(
        "rank + 1 AS rank", "sequence AS other", "offset AS other_offset"
    )
    window = Window.partitionBy("sequence").orderBy("offset")
    alignment = struct("other", (col("other_offset") - col("offset")).alias("shift"))
    extends_chain = (lag("depth").over(window) > 1) & (
        lag(alignment).over(window) == alignment
    )
    with_heads = suffixes.join(previous, "rank", "left").withColumn(
        "head", F.max(when(extends_chain, 0).otherwise(col("offset"))).over(window)
    )
    chains = with_heads.groupBy("sequence", "head").agg(
        *(
            min_by(name, "offset").alias(name)
            for name in ("other", "other_offset", "depth")
        ),
        sort_array(collect_list(struct("offset", "rank"))).alias("chain"),
    )
    heads = chains.join(sequences.select("sequence", "symbols"), "sequence")
    heads = heads.withColumn("own", expr("slice(symbols, head + 1, depth - 1)")).drop(
        "symbols"
    )
    pairs = heads.join(
        sequences.selectExpr("sequence AS other", "symbols"), "other", "left"
    )
    # A generator evaluates the slice within the join. A lambda would get a copy of the whole array.
    other_prefix = expr("explode(array(slice(symbols, other_offset + 1, depth - 1)))")
    pairs = pairs.withColumn("theirs", other_prefix)
    matches_sql = "zip_with(own, theirs, (a, b) -> a <=> b)"
    lcp_sql = (
        f"coalesce(array_position(array_append({matches_sql}, false), false) - 1, 0)"
    )
    match_ends = pairs.selectExpr("sequence", "chain", f"head + {lcp_sql} AS end")
    return match_ends.selectExpr("sequence", "end", "inline(chain)").selectExpr(
        "sequence", "offset", "rank", "end - offset AS lcp"
    )


def explode_lcp_intervals(suffixes: DataFrame, levels: int) -> DataFrame:
    """Emit one row per suffix and `level` (1 to `levels`), with the id of its LCP `interval`.

    An interval is a maximal run of consecutive ranks whose suffixes share their first `level`
    symbols. `inner_lcp` is null on the interval's first row; its minimum over the remaining rows is
    the length of the interval's longest common prefix.
    """
    flags = {f"opens_{n}": (col("lcp") < n).cast("int") for n in range(1, levels + 1)}
    numbered = with_running_totals(
        suffixes.withColumns(flags), list(flags), order=["rank"]
    )
    intervals = posexplode(array(*(f"running_{name}" for name in flags)))
    exploded = numbered.select(*suffixes.columns, intervals.alias("level", "interval"))
    exploded = exploded.withColumn("level", col("level") + 1)
    return exploded.withColumn("inner_lcp", expr("if(lcp >= level, lcp, NULL)"))
