"""CSV string helpers for field splitting, trimming, null markers and header normalization."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    transform,
    when,
)

from kerbside.functions.columns import ColumnOrName, as_column

PADDING = " \t"
MISSING_MARKER = "NA"

# Matches one field and its trailing comma. A field is unquoted, or quoted with inner quotes
# doubled. Possessive quantifiers prevent backtracking and stack overflows on long fields.
_CSV_FIELD_PATTERN = (
    r'\G(?:[ \t]*+(?="))?+("(?:[^"]++|"")*+"(?=[ \t]*+,)|[^,]*+)[ \t]*+,'
)

_WORD_BOUNDARY_PATTERN = r"(?<=[a-z])(?=[A-Z])|[^A-Za-z0-9]+"
_DEFAULT_COLUMN_NAME = "x"


def trim_padding(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(PADDING))


def unless_missing(cell: ColumnOrName) -> Column:
    """Replace an empty string or the missing-value marker with null. Expects trimmed input."""
    cell = as_column(cell)
    return when(~cell.isin("", MISSING_MARKER), cell)


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. Backslash is not an escape character.

    `from_csv` is unsuitable because it needs the field count up front and silently pads short rows.
    """
    line = as_column(line)

    def unquote(cell: Column) -> Column:
        content = substr(cell, lit(2), length(cell) - 2)
        return when(cell.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
            cell
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def snake_case(name: ColumnOrName) -> Column:
    """A header held in a column, in snake_case: `depotFee (USD)` gives `depot_fee_usd`."""
    words = btrim(regexp_replace(name, _WORD_BOUNDARY_PATTERN, "_"), lit("_"))
    return when(words == "", _DEFAULT_COLUMN_NAME).otherwise(lower(words))


def snake_case_name(name: str) -> str:
    """Convert a DataFrame column name using the same rules as `snake_case`."""
    return (
        re.sub(_WORD_BOUNDARY_PATTERN, "_", name).strip("_").lower()
        or _DEFAULT_COLUMN_NAME
    )


def concat_reasons(**conditions: Column) -> Column:
    """Join the names of the true conditions with commas, in order; empty if none are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
