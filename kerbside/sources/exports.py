"""Read and write the CSV exports that pass cleaned data to the warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.functions.columns import alias_expressions
from kerbside.operators.columns import clean_text_columns
from kerbside.schemas import Schema, to_ddl
from kerbside.sources import files
from kerbside.sources.store import CSV_OPTIONS, TableStore

# Empty marker file that identifies a folder as an export.
EXPORT_MARKER = "_KERBSIDE_EXPORT"

# Spark's cast alone would also accept "2024", "2024-1-5" and dates with trailing text.
_ISO_DATE_PATTERN = r"r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'"


def export_clean_csv(df: DataFrame, store: TableStore, name: str) -> DataFrame:
    """Write a table as CSV with a header, ISO dates and `NA` for null, and return the stored rows.

    Any previous export with the same name is replaced when the store is committed.
    """
    return store.replace(name, df, file_format="csv")


def export_to_path(df: DataFrame, path: str) -> None:
    """Write a table directly to `path` in the `export_clean_csv` format, for external tools.

    The folder is published atomically. A previous export at `path` is moved to the sibling folder
    `_<name>.<id>.superseded`. Any other content at `path` raises `FileExistsError`.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    existing_names = files.list_names(spark, path)
    if existing_names and EXPORT_MARKER not in existing_names:
        raise FileExistsError(f"{path} holds something other than an earlier export")
    parent, _, name = path.rpartition("/")
    hidden_prefix = f"{parent}/_{name}.{uuid.uuid4().hex[:16]}"
    df.write.options(**CSV_OPTIONS).csv(f"{hidden_prefix}.pending")
    files.create_text(spark, f"{hidden_prefix}.pending/{EXPORT_MARKER}", "")
    if name in files.list_names(spark, parent):
        files.rename(spark, path, f"{hidden_prefix}.superseded")
    files.rename(spark, f"{hidden_prefix}.pending", path)


def read_export(
    spark: SparkSession, path: str | list[str], schema: Schema, line_breaks: bool = True
) -> DataFrame:
    """Read cleaned CSV files and cast them to `schema`. A mismatched header raises an error.

    Values that fail to cast become null, and their text is kept in the `unfit_cells` map, which is
    null for valid rows. Decimals are rounded half away from zero, and dates must be valid calendar
    dates in YYYY-MM-DD format.

    Enabling `line_breaks` allows multiline fields but limits each file to one task. Disable it for
    large files from other tools so that they can be split.
    """
    string_schema = to_ddl(dict.fromkeys(schema, "string"))
    options = {**CSV_OPTIONS, "enforceSchema": False, "multiLine": line_breaks}
    raw_df = spark.read.load(path, "csv", string_schema, **options)
    cast_columns = [name for name, dtype in schema.items() if dtype != "string"]
    cast_inputs = {
        c: f"if({c} RLIKE {_ISO_DATE_PATTERN}, {c}, NULL)" if schema[c] == "date" else c
        for c in cast_columns
    }
    parsed_df = clean_text_columns(raw_df, list(schema)).selectExpr(
        "*",
        *(
            f"try_cast({cast_inputs[name]} AS {schema[name]}) AS _typed_{name}"
            for name in cast_columns
        ),
    )
    cast_failures = {
        name: f"if(_typed_{name} IS NULL, {name}, NULL)" for name in cast_columns
    }
    map_entries = ", ".join(
        f"'{name}', {expression}" for name, expression in cast_failures.items()
    )
    return parsed_df.select(
        *alias_expressions(
            **{
                name: f"_typed_{name}" if name in cast_columns else name
                for name in schema
            }
        ),
        expr(
            f"nvl2(coalesce({', '.join(cast_failures.values())}), map({map_entries}), NULL) AS unfit_cells"
        ),
    )
