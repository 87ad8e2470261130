"""Read CSV deliveries whose headers vary from file to file.

Spark's CSV reader applies one header to all files and maps fields by position. Deliveries can have
reordered, extra or missing columns, so this module joins each line to its own file's header and
maps fields by name. Large files are still parsed in parallel.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    rtrim,
    size,
    struct,
    transform,
    when,
)

from kerbside.functions.columns import alias_expressions, quoted
from kerbside.functions.numbers import parse_integer, parse_number
from kerbside.functions.text import (
    snake_case,
    split_csv_line,
    trim_padding,
    unless_missing,
)
from kerbside.operators.columns import summarise
from kerbside.operators.joins import join_lookup, ensure_size_estimate
from kerbside.schemas import CSV_LINES, DRIVER_CSV, RIDE_CSV, Schema, to_ddl
from kerbside.sources.scratch import materialize, checkpoint

# Maps each non-string type to its parser and the error code reported when parsing fails.
_PARSERS = {
    "bigint": (parse_integer, "not_integer"),
    "double": (parse_number, "not_number"),
}
_BLOCK_KEY = ["file_id", "block"]

# Target size of a bundle of lines: large enough that few records cross bundle boundaries, and small
# enough that a task can read thousands of bundles at once. It does not affect the result.
BUNDLE_BYTES = 4096
_BUNDLE_SCHEMA = {
    "file_id": "string",
    "block": "bigint",
    "id": "bigint",
    "lines": "array<string>",
    "n_lines": "int",
    "flips_before": "bigint",
    "flips_after": "bigint",
    "even_starts": "array<int>",
    "odd_starts": "array<int>",
}


def read_lines(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Read a delivery's lines as `file_id`, `line_no` (1-based) and `line`.

    `path` points to plain or compressed CSV files, whose paths are used as file IDs. Numbering the
    lines requires a scratch copy. A path ending in `.parquet` is read as a table of previously
    ingested lines.

    With `line_breaks`, quoted fields may span lines, and each record takes the number of its first
    line. This assumes that all quotes are balanced.
    """
    if _is_parquet_path(path):
        return spark.read.schema(to_ddl(CSV_LINES)).parquet(path)
    if line_breaks:
        return _read_records(spark, path)

    # The generated IDs depend on the scan plan, so materialize them before use.
    raw_lines = materialize(_scan(spark, path))
    block_stats = summarise(
        raw_lines, _BLOCK_KEY, last_id="max(id)", n_lines="count(*)"
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("file_id").orderBy("block"))
    offsets = block_stats.select(
        *_BLOCK_KEY, *alias_expressions(shift=last_line_no - col("last_id"))
    )
    with_offsets = join_lookup(
        raw_lines, ensure_size_estimate(offsets), _BLOCK_KEY, "inner", spread_by="id"
    )
    return with_offsets.selectExpr("file_id", "id + shift AS line_no", "line")


def open_delivery(
    spark: SparkSession, path: str, declared: Schema, line_breaks: bool = False
) -> Delivery:
    """Open the files at `path` for parsing directly from the scan, without a scratch copy.

    Lines are not numbered, so use `read_lines` if you need line numbers in `problems`.
    """
    if line_breaks or _is_parquet_path(path):
        return Delivery(read_lines(spark, path, line_breaks), declared)

    # The first scan finds candidate headers: the few lines with a declared column name as a field.
    # Any other line is either a record or the first line of a file that is rejected anyway.
    names_pattern = "|".join(map(re.escape, declared))
    contains_name = greatest(
        *(col("line").contains(name) for name in declared), lit(False)
    )
    is_candidate = contains_name & col("line").rlike(
        f'(^|,)[ \t"]*({names_pattern})[ \t"]*(,|$)'
    )
    masked_lines = _scan(spark, path).withColumn(
        "line", when(is_candidate, col("line"))
    )
    counts = summarise(
        masked_lines,
        ["file_id", "line"],
        n="count(*)",
        id="min(if(block = 0, id, NULL))",
    )
    is_first = col("id").eqNullSafe(F.min("id").over(Window.partitionBy("file_id")))
    candidates = materialize(
        counts.withColumn("is_first", is_first).filter("line IS NOT NULL")
    ).selectExpr("*", "explode(sequence(1, n)) AS copy")
    headers = candidates.selectExpr(
        "file_id", "if(is_first AND copy = 1, 1L, NULL) AS line_no", "line"
    )
    data_lines = _scan(spark, path, with_ids=False).filter(~is_candidate).drop("block")
    return Delivery(headers.unionByName(data_lines, allowMissingColumns=True), declared)


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _scan(
    spark: SparkSession, path: str, with_ids: bool = True, **options: str
) -> DataFrame:
    """Read text lines. Large files are split into blocks, with consecutive IDs within each."""
    return spark.read.text(path, recursiveFileLookup=True, **options).selectExpr(
        "_metadata.file_path AS file_id",
        "_metadata.file_block_start AS block",
        *(["monotonically_increasing_id() AS id"] if with_ids else []),
        "value AS line",
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Assemble lines into CSV records. A record starts after an even number of quotes in its file.

    A line with an odd number of quotes flips the quote parity, so a multiline record spans from one
    flip to the next. A block's starting parity is unknown during the scan, so its lines are stored
    in bundles with record start positions for both parities. Cumulative flip counts across blocks
    then determine which applies. Records are assembled within their bundle; only those that cross
    a bundle boundary are shuffled.

    The cross-bundle records are materialized along with each file's first record, so a filter on
    `line_no = 1` finds the headers without scanning the bundles.
    """
    bundles = materialize(_bundle_lines(_scan(spark, path, lineSep="\n")))
    block_stats = summarise(
        bundles,
        _BLOCK_KEY,
        last_id="max(id + n_lines - 1)",
        n_lines="sum(n_lines)",
        last_flip="max(flips_after)",
        n_flips="sum(flips_after - flips_before)",
    )
    running_window = Window.partitionBy("file_id").orderBy("block")
    offsets = block_stats.select(
        *_BLOCK_KEY,
        *alias_expressions(
            shift=F.sum("n_lines").over(running_window) - col("last_id"),
            flip_shift=F.sum("n_flips").over(running_window) - col("last_flip"),
        ),
    )
    with_offsets = join_lookup(
        bundles, ensure_size_estimate(offsets), _BLOCK_KEY, "inner", spread_by="id"
    ).selectExpr(
        "*",
        "flips_before + flip_shift AS before",
        "flips_after + flip_shift AS after",
        "if(flip_shift % 2 = 0, even_starts, odd_starts) AS starts",
    )
    with_offsets = with_offsets.withColumn(
        "line_nos", expr("transform(starts, at -> id + shift + at)")
    )
    length_sql = "coalesce(get(starts, piece + 1), n_lines) - starts[piece]"
    fragments = with_offsets.selectExpr(
        "*", "posexplode(line_nos) AS (piece, line_no)"
    ).selectExpr(
        "file_id",
        "line_no",
        rf"array_join(slice(lines, starts[piece] + 1, {length_sql}), '\n') AS line",
        """CASE WHEN piece = 0 AND before % 2 = 1 THEN before
                WHEN piece = size(starts) - 1 AND after % 2 = 1 THEN after END AS opening_flip""",
    )
    merged_records = summarise(
        fragments.filter("opening_flip IS NOT NULL OR line_no = 1"),
        ["file_id", "opening_flip"],
        line_no="min(line_no)",
        line=r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')",
    )
    unsplit_records = fragments.filter("opening_flip IS NULL AND line_no > 1")
    records = (
        materialize(merged_records).unionByName(unsplit_records).drop("opening_flip")
    )
    return records.withColumn("line", rtrim("line", lit("\r")))


def _bundle_lines(raw_lines: DataFrame) -> DataFrame:
    """Group each block's consecutive lines into bundles, without a shuffle.

    Each output row holds a bundle's `lines` and the `id` of its first line. Quote parity flips are
    counted from the start of the task. `even_starts` and `odd_starts` hold the positions in the
    bundle of its first line and of the lines that follow an even or odd number of flips.
    """

    def bundle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flip_counts = [0]
        for batch in filter(len, batches):
            lines = batch["line"]
            quote_parity = pc.count_substring(lines, '"').to_numpy() % 2
            flip_counts = flip_counts[-1] + np.cumsum(np.append(0, quote_parity))
            bucket_ids = (
                np.cumsum(pc.binary_length(lines).to_numpy() + 1) // BUNDLE_BYTES
            )
            is_bundle_start = np.diff(bucket_ids, prepend=-1) > 0
            for key in batch.select(_BLOCK_KEY).columns:
                is_bundle_start[1:] |= np.asarray(pc.not_equal(key[1:], key[:-1]))
            bundle_starts = np.flatnonzero(is_bundle_start)
            bounds = np.append(bundle_starts, len(lines)).astype(np.int32)
            positions = np.arange(len(lines), dtype=np.int32) - np.repeat(
                bounds[:-1], np.diff(bounds)
            )

            columns = {
                name: batch[name].take(bundle_starts) for name in (*_BLOCK_KEY, "id")
            }
            columns["lines"] = pa.ListArray.from_arrays(bounds, lines)
            columns["n_lines"] = np.diff(bounds)
            columns["flips_before"], columns["flips_after"] = (
                flip_counts[bundle_starts],
                flip_counts[bounds[1:]],
            )
            for parity, name in enumerate(("even_starts", "odd_starts")):
                indices = np.flatnonzero(
                    is_bundle_start | (flip_counts[:-1] % 2 == parity)
                )
                columns[name] = pa.ListArray.from_arrays(
                    indices.searchsorted(bounds), positions[indices]
                )
            yield pa.record_batch(columns)

    return raw_lines.mapInArrow(bundle_batches, to_ddl(_BUNDLE_SCHEMA))


class Delivery:
    """Parses and validates the lines of CSV files against a declared schema.

    A file is readable if its first line contains each declared header exactly once. Otherwise the
    entire file is rejected. Undeclared columns are ignored.
    """

    def __init__(self, lines: DataFrame, declared: Schema) -> None:
        self.lines = lines
        self.declared = declared
        self._wanted = lit(list(declared))
        self._headers = ensure_size_estimate(self._read_headers())

    def records(self) -> DataFrame:
        """Return one row per non-blank data line in each readable file.

        Columns are named after the declared headers. A value is null if its field is empty, marked
        as missing, absent, or cannot be parsed as the declared type.
        """
        parsed_columns = {}
        for header, dtype in self.declared.items():
            parse = _PARSERS[dtype][0] if dtype in _PARSERS else unless_missing
            parsed_columns[header] = parse(quoted(header))
        return self._cells().select(*alias_expressions(**parsed_columns))

    def problems(self) -> DataFrame:
        """Return one row per line with the wrong field count and per field that fails to parse."""
        null_string = "CAST(NULL AS string)"
        field_count_error = """CASE WHEN _n_cells < _n_headers THEN 'too_few_cells'
                           WHEN _n_cells > _n_headers THEN 'too_many_cells' END"""
        checks = [
            struct(
                *alias_expressions(
                    header=null_string, problem=field_count_error, cell=null_string
                )
            )
        ]
        for header, dtype in self.declared.items():
            if dtype in _PARSERS:
                parse, error_code = _PARSERS[dtype]
                field = quoted(header)
                parse_error = when(
                    isnotnull(unless_missing(field)) & isnull(parse(field)), error_code
                )
                checks.append(
                    struct(
                        *alias_expressions(
                            header=lit(header), problem=parse_error, cell=field
                        )
                    )
                )
        check_results = self._cells().select(
            "file_id", "line_no", inline(array(*checks))
        )
        return check_results.filter("problem IS NOT NULL")

    def refused_files(self) -> DataFrame:
        """Return each rejected file with its `n_lines` and its missing and duplicate headers."""
        line_counts = summarise(self.lines, ["file_id"], n_lines="count(*)")
        rejected_files = line_counts.join(self._headers, "file_id", "left").filter(
            "readable IS NOT TRUE"
        )
        return rejected_files.select(
            "file_id",
            "n_lines",
            *alias_expressions(
                missing_headers=concat_ws(",", coalesce("missing", self._wanted)),
                repeated_headers=concat_ws(",", "repeated"),
            ),
        )

    def header_audit(self) -> DataFrame:
        """Return each header field with its position, snake_case name and whether it is declared.

        Duplicate names within a file get a numeric suffix, as in `clean_names`.
        """
        explode_sql = "posexplode(names) AS (index, raw_name)"
        fields = self._headers.selectExpr("file_id", "readable", explode_sql)
        fields = fields.withColumn("name", snake_case("raw_name"))
        occurrence = row_number().over(
            Window.partitionBy("file_id", "name").orderBy("index")
        )
        while (
            not (fields := checkpoint(fields.withColumn("clash", occurrence)))
            .filter("clash > 1")
            .isEmpty()
        ):
            fields = fields.withColumn(
                "name", expr("concat_ws('_', name, nullif(clash, 1))")
            )
        return fields.select(
            "file_id",
            *alias_expressions(
                position="index + 1",
                raw_name="raw_name",
                clean_name="name",
                declared=array_contains(self._wanted, col("raw_name")),
                file_readable="readable",
            ),
        )

    def _read_headers(self) -> DataFrame:
        def is_duplicate(header: Column) -> Column:
            return size("names") - size(array_remove("names", header)) > 1

        names = transform(split_csv_line("line"), lambda field: trim_padding(field))
        headers = self.lines.filter("line_no = 1").select(
            "file_id", *alias_expressions(names=names)
        )
        header_errors = {
            "missing": array_except(self._wanted, "names"),
            "repeated": F.filter(self._wanted, is_duplicate),
        }
        return headers.withColumns(header_errors).selectExpr(
            "*", "size(missing) + size(repeated) = 0 AS readable"
        )

    def _cells(self) -> DataFrame:
        """Return each record's trimmed declared fields, plus the record and header field counts."""
        positions, fields = {}, {}
        for index, header in enumerate(self.declared):
            positions[f"_place{index}"] = (array_position("names", header) - 1).cast(
                "int"
            )
            fields[header] = trim_padding(get("_cells", f"_place{index}"))
        layouts = self._headers.filter("readable").select(
            "file_id", *alias_expressions(_n_headers="size(names)", **positions)
        )
        records = self.lines.filter("line_no > 1 OR line_no IS NULL")
        records = records.filter(trim_padding("line") != "")
        with_layouts = join_lookup(records, layouts, ["file_id"], "inner")
        return with_layouts.withColumn("_cells", split_csv_line("line")).select(
            "file_id",
            "line_no",
            "_n_headers",
            *alias_expressions(_n_cells="size(_cells)", **fields),
        )


def read_rides_csv(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read the nine declared ride columns from the CSV files at `path`. Dates remain strings."""
    return open_delivery(spark, path, RIDE_CSV, line_breaks).records()


def read_drivers_csv(
    spark: SparkSession, path: str, line_breaks: bool = False
) -> DataFrame:
    """Read the seven declared driver columns from the CSV files at `path`."""
    return open_delivery(spark, path, DRIVER_CSV, line_breaks).records()
