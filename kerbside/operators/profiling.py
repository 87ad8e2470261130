"""Column profiling for any table. Profiles have one row per column, even if the table is empty."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    col,
    create_map,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.functions.numbers import to_double_literal, finite
from kerbside.operators.columns import (
    columns_of_type,
    map_columns,
    single_row,
    union_by_name,
    summarise,
    unpivot_columns,
)
from kerbside.operators.quantiles import quantile, rank_value_counts
from kerbside.sources.scratch import checkpoint

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
PERCENTS = (0, 1, 25, 50, 75, 99, 100)

# Each histogram bin is split into this many cells (sub-bins) to locate the quartiles.
_CELLS_PER_BIN = 1024

# A quartile cell with over this fraction of a column's values is subdivided, since a scan is cheaper
# than shuffling them. That only pays off for a few passes. Results are exact either way.
_CROWDED_SHARE = 0.25
_FURTHER_CUTS = 3

# The relative rank error of `percentile_approx` is at most 1/accuracy.
_SKETCH_ACCURACY = 4000


@dataclass(frozen=True)
class Range:
    """Inclusive range of valid values. A bound is a number, a column name, or None if unbounded."""

    lower: float | str | None = None
    upper: float | str | None = None


def table_overview(
    frame: DataFrame, order_by: Sequence[str] | None = None, n: int = 5
) -> DataFrame:
    """Return each column's position, type, row count and first `n` values.

    Rows sort ascending by `order_by`, by default all columns from left to right, nulls last.
    """
    order = [asc_nulls_last(quoted(name)) for name in order_by or frame.columns]
    string_casts = [
        f"coalesce(CAST({quoted(name)} AS string), 'NA')" for name in frame.columns
    ]
    first_rows = frame.orderBy(*order).limit(n).selectExpr(*string_casts).collect()
    descriptions = []
    for index, field in enumerate(frame.schema):
        fields = alias_expressions(
            variable=lit(field.name),
            position=lit(index + 1),
            kind=lit(_type_label(field.dataType)),
            first_values=lit(", ".join(row[index] for row in first_rows)),
        )
        descriptions.append(struct(*fields))
    row_count_df = summarise(frame, [], n_rows="count(*)")
    overview = row_count_df.select("n_rows", inline(array(*descriptions)))
    return overview.select("variable", "position", "kind", "n_rows", "first_values")


def null_counts(frame: DataFrame) -> DataFrame:
    """Count the null and NaN values (`n_na`) in each column.

    `position` is 1 for the column with the most missing values; ties preserve column order.
    """
    float_columns = columns_of_type(frame, FloatType, DoubleType)
    entries = []
    for index, name in enumerate(frame.columns):
        value = (
            f"nanvl({quoted(name)}, NULL)" if name in float_columns else quoted(name)
        )
        fields = alias_expressions(
            n_present=f"count({value})",
            index=str(index),
            variable=lit(name),
            n_na=f"count(*) - count({value})",
        )
        entries.append(struct(*fields))
    ordered = summarise(frame, [], entries=sort_array(array(*entries)))
    return ordered.selectExpr("posexplode(entries)").selectExpr(
        "col.variable", "col.n_na", "pos + 1 AS position"
    )


def profile_numeric(frame: DataFrame, bins: int = 5) -> DataFrame:
    """Profile numeric columns: missing values, mean, sample stddev, exact quartiles and histogram.

    NaN and infinities count as missing. `hist` counts values in equal-width bins from `p0` to `p100`.

    The table is scanned three times but never sorted: first for the moments, then for counts in
    narrow cells (sub-bins), and last for the values in the few cells that contain a quartile. If an
    outlier forces the other values into one cell, an extra scan subdivides that cell.
    """
    return _profile_numeric(frame, bins).drop("n_rows")


def _profile_numeric(frame: DataFrame, bins: int = 5) -> DataFrame:
    numeric_df = _to_finite_doubles(frame)
    moments = _describe_columns(
        numeric_df,
        n_rows="count(*)",
        n_missing="count(*) - count({0})",
        complete_rate="try_divide(count({0}), count(*))",
        mean="avg({0})",
        sd="stddev_samp({0})",
        p0="min({0})",
        p100="max({0})",
    ).toArrow()
    n_cells = bins * _CELLS_PER_BIN
    entries = []
    for index, column_stats in enumerate(moments.to_pylist()):
        value = quoted(column_stats["variable"])
        cell_sql = _bin_index_sql(
            value, column_stats["p0"], column_stats["p100"], n_cells
        )
        entries.append(f"struct({cell_sql} AS cell, {value} AS value)")
    binned = numeric_df.selectExpr(
        f"posexplode(array({', '.join(entries)})) AS (index, entry)"
    )
    values = binned.select("index", "entry.*").filter("value IS NOT NULL")

    bin_counts_sql = ", ".join(
        f"sum(if(cell DIV {_CELLS_PER_BIN} = {b}, n, 0))" for b in range(bins)
    )
    distributions = summarise(
        rank_value_counts(_counts_near_quartiles(values, n_cells), ["index"]),
        ["index"],
        **{name: quantile(probability) for name, probability in QUARTILES.items()},
        hist=f"array({bin_counts_sql})",
    )
    indexed = moments.append_column(
        "index", pa.array(range(moments.num_rows), pa.int32())
    )
    profile = frame.sparkSession.createDataFrame(indexed).join(
        broadcast(distributions), "index", "left"
    )
    return profile.select(*moments.column_names[:-1], *QUARTILES, "p100", "hist")


def _bin_index_sql(
    value: str, lowest: float | None, highest: float | None, n_cells: int
) -> str:
    """Build SQL for a value's index among `n_cells` equal-width cells from `lowest` to `highest`."""
    if lowest is None or lowest / 2 == highest / 2:
        return "0"
    # Halve the operands so the range doesn't overflow for values near the largest double.
    scaled = f"({value} / 2 - {to_double_literal(lowest / 2)}) / {to_double_literal(highest / 2 - lowest / 2)}"
    return f"least(int({scaled} * {n_cells}), {n_cells - 1})"


def _counts_near_quartiles(values: DataFrame, n_cells: int) -> DataFrame:
    """Compute value counts, collapsing each cell without a quartile into one row at its minimum."""
    aggregations = {"value": "min(value)", "highest": "max(value)", "n": "count(*)"}
    cells, quartile_cells = _find_quartile_bins(
        summarise(values, ["index", "cell"], **aggregations)
    )
    for _ in range(_FURTHER_CUTS):
        oversized = [
            cell
            for cell in quartile_cells
            if cell.n > max(n_cells, cell.total * _CROWDED_SHARE)
        ]
        if not oversized:
            break
        cases = " ".join(
            f"WHEN {_in_bins_sql([cell])} THEN {_bin_index_sql('value', cell.value, cell.highest, n_cells)}"
            for cell in oversized
        )
        rebinned = values.filter(_in_bins_sql(oversized)).withColumn(
            "part", expr(f"CASE {cases} END")
        )
        subcells = summarise(rebinned, ["index", "cell", "part"], **aggregations).drop(
            "part"
        )
        other_cells = cells.filter(f"NOT {_in_bins_sql(oversized)}").select(
            subcells.columns
        )
        cells, quartile_cells = _find_quartile_bins(subcells.union(other_cells))
    exact_counts = summarise(
        values.filter(_in_bins_sql(quartile_cells)),
        ["index", "cell", "value"],
        n="count(*)",
    )
    return exact_counts.union(cells.filter("NOT wanted").select(exact_counts.columns))


def _find_quartile_bins(cells: DataFrame) -> tuple[DataFrame, list[Row]]:
    """Flag as `wanted` the cells that contain a quartile and more than one distinct value.

    Returns all cells and a list of the flagged ones. The windows run over cells, not input rows,
    and at most six cells per column are collected to the driver.
    """
    column_window = Window.partitionBy("index")
    contains_quartile = " OR ".join(
        f"(through > floor((total - 1) * {p}) AND through - n <= ceil((total - 1) * {p}))"
        for p in QUARTILES.values()
    )
    flagged = checkpoint(
        cells.withColumn("through", F.sum("n").over(column_window.orderBy("value")))
        .withColumn("total", F.sum("n").over(column_window))
        .withColumn("wanted", expr(f"value < highest AND ({contains_quartile})"))
    )
    return flagged, flagged.filter("wanted").collect()


def _in_bins_sql(cells: Sequence[Row]) -> str:
    """Build a SQL predicate that tests whether a column's `value` lies in any of the cells."""
    predicates = [
        f"index = {cell['index']}"
        f" AND value >= {to_double_literal(cell.value)} AND value <= {to_double_literal(cell.highest)}"
        for cell in cells
    ]
    return f"({' OR '.join(predicates) or 'false'})"


def column_summary(frame: DataFrame) -> DataFrame:
    """Return each column's type, row and missing counts, plus summary statistics if numeric."""
    type_map_args = [
        lit(item)
        for field in frame.schema
        for item in (field.name, _type_label(field.dataType))
    ]
    statistics = alias_expressions(
        minimum="p0", q1="p25", median="p50", mean="mean", q3="p75", maximum="p100"
    )
    summary = _profile_numeric(frame).select(
        "variable", "n_rows", "n_missing", *statistics
    )
    numeric_columns = columns_of_type(frame, NumericType)
    if other_columns := [
        quoted(name) for name in frame.columns if name not in numeric_columns
    ]:
        counts = {"n_rows": "count(*)", "n_missing": "count(*) - count({0})"}
        summary = union_by_name(
            [summary, _describe_columns(frame.select(other_columns), **counts)]
        )
    type_label = create_map(*type_map_args)[col("variable")].alias("kind")
    return summary.select("variable", type_label, *summary.columns[1:])


def approx_percentiles(
    frame: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of each numeric column in a single scan, with rank error under 0.1%.

    Each result is a value from the column; percentiles 0 and 100 are the exact min and max.
    """
    numeric_df = _to_finite_doubles(frame)
    # One task merges all sketches, so bound their number by cluster size rather than table size.
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numeric_df = numeric_df.coalesce(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )
    fractions = ", ".join(f"{percent / 100}D" for percent in percents)
    column_stats = _describe_columns(
        numeric_df,
        n="count({0})",
        lowest="min({0})",
        highest="max({0})",
        found=f"percentile_approx({{0}}, array({fractions}), {_SKETCH_ACCURACY})",
    )
    return column_stats.select("*", posexplode(lit(list(percents)))).selectExpr(
        "variable",
        "col AS percent",
        "n",
        "CASE col WHEN 0 THEN lowest WHEN 100 THEN highest ELSE found[pos] END AS value",
    )


def profile_text(frame: DataFrame) -> DataFrame:
    """Profile string columns: null, empty, whitespace-only and distinct counts, and min/max length."""
    columns = columns_of_type(frame, StringType)
    if not columns:
        raise ValueError("the table has no text column")
    values = unpivot_columns(frame.select(*map(quoted, columns)))
    counts = summarise(values, ["variable", "value"], n="count(*)")
    placeholder_rows = single_row(frame.sparkSession).select(
        explode(lit(columns)).alias("variable"), lit(0).alias("n")
    )
    return summarise(
        union_by_name([counts, placeholder_rows]),
        ["variable"],
        n_missing="sum(if(value IS NULL, n, 0))",
        complete_rate="try_divide(sum(if(value IS NULL, 0, n)), sum(n))",
        min_length="min(length(value))",
        max_length="max(length(value))",
        n_empty="sum(if(value = '', n, 0))",
        n_whitespace=r"sum(if(value != '' AND btrim(value, ' \t\r\n') = '', n, 0))",
        n_unique="count(value)",
    )


def range_violations(frame: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Count each column's finite values and how many fall below or above its allowed range."""

    def bound_to_sql(bound: float | str | None) -> str:
        if bound is None:
            return "NULL"
        return quoted(bound) if isinstance(bound, str) else to_double_literal(bound)

    count_exprs = {
        name: f"""struct(
            count({quoted(name)}) AS n_checked,
            count_if({quoted(name)} < {bound_to_sql(allowed.lower)}) AS n_below,
            count_if({quoted(name)} > {bound_to_sql(allowed.upper)}) AS n_above)"""
        for name, allowed in ranges.items()
    }
    violation_counts = summarise(_to_finite_doubles(frame), [], **count_exprs)
    return unpivot_columns(violation_counts).select("variable", "value.*")


def _describe_columns(frame: DataFrame, **statistics: str) -> DataFrame:
    """Return one row per column from one aggregation. In a statistic's SQL, `{0}` is the column."""
    fields = ", ".join(f"{sql} AS {name}" for name, sql in statistics.items())
    aggregations = {
        name: f"struct({fields.format(quoted(name))})" for name in frame.columns
    }
    return unpivot_columns(summarise(frame, [], **aggregations)).select(
        "variable", "value.*"
    )


def _to_finite_doubles(frame: DataFrame) -> DataFrame:
    columns = columns_of_type(frame, NumericType)
    if not columns:
        raise ValueError("the table has no numeric column")
    doubles = frame.selectExpr(
        *(f"double({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    return map_columns(doubles, columns_of_type(frame, FloatType, DoubleType), finite)


def _type_label(data_type: DataType) -> str:
    if isinstance(data_type, IntegralType):
        return "integer"
    return "text" if isinstance(data_type, StringType) else data_type.typeName()
