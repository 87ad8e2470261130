"""Column expression helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    get,
    inline,
    length,
    lit,
    sequence,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in O(log n) passes.

    Appending to an array in `aggregate` would copy it for every element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = get(acc, index - F.pow(2, exponent).cast("int"))
            return coalesce(combine(previous, value), value)

        return transform(acc, combine_with_previous)

    def get_stride_exponents(array: Column) -> Column:
        return sequence(lit(0), length(F.bin(array_size(array))) - 1)

    return let(
        values, lambda array: aggregate(get_stride_exponents(array), array, scan_step)
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting existing ones of the same name.

    The struct is evaluated once per row. Spark would inline a plain column's expression into every
    filter that references it, but it does not inline generators.
    """
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*other_cols, inline(F.array(struct_col)))
