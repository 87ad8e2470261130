"""Renaming, recoding and reshaping columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, try_to_date

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.functions.dates import parse_month_day_year
from kerbside.functions.text import snake_case_name, trim_padding, unless_missing


def clean_names(df: DataFrame) -> DataFrame:
    """Rename all columns to snake_case, suffixing duplicates with `_2`, `_3`, etc. until unique."""
    names = [snake_case_name(name) for name in df.columns]
    while len(set(names)) < len(names):
        occurrences = [
            names[: index + 1].count(name) for index, name in enumerate(names)
        ]
        names = [
            name if n == 1 else f"{name}_{n}" for name, n in zip(names, occurrences)
        ]
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike `withColumnsRenamed`, this raises if a column is missing."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"no such column: {', '.join(missing)}")
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[str], Column]
) -> DataFrame:
    """Replace each of the given columns with the result of applying `transform` to it."""
    return df.withColumns({name: transform(quoted(name)) for name in columns})


def columns_of_type(df: DataFrame, *data_types: type) -> list[str]:
    """Return the names of the columns whose type is one of the given `DataType` classes."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]


def clean_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim spaces and tabs from string columns, and convert empty strings and `NA` to null."""
    return map_columns(map_columns(df, columns, trim_padding), columns, unless_missing)


def parse_date(df: DataFrame, column: str, pattern: str | None = None) -> DataFrame:
    """Parse dates with a Spark pattern, or as month/day/year by default. Invalid dates are null."""
    parsed = try_to_date(column, pattern) if pattern else parse_month_day_year(column)
    return df.withColumn(column, parsed)


def fill_missing_category(df: DataFrame, column: str, label: str) -> DataFrame:
    """Fill nulls in a string column with `label`, so they form their own category."""
    return df.withColumn(column, coalesce(column, lit(label)))


def drop_null_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this is pushed down to scans."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the distinct combinations of `columns`, which defaults to all columns."""
    return df.select(*map(quoted, columns or df.columns)).distinct()


def unpivot_columns(
    df: DataFrame,
    names_to: str = "variable",
    values_to: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot all columns except `keep` to long format, retaining null values."""
    value_columns = [quoted(name) for name in df.columns if name not in keep]
    return df.unpivot(
        [quoted(name) for name in keep], value_columns, names_to, values_to
    )


def summarise(
    df: DataFrame, by: Sequence[str], /, **aggregates: Column | str
) -> DataFrame:
    """Group and aggregate. Each keyword names an aggregate, given as a column or as SQL."""
    return df.groupBy(*by).agg(*alias_expressions(**aggregates))


def single_row(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, adding a first column that names each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
