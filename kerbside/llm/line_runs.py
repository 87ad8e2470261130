"""Deduplication of repeated runs of lines, using a suffix array over line ids.

1. Assign ids to lines that occur more than once. A unique line cannot be part of a repeat, so it
   splits its document into *segments* of ids. Identical segments are reduced to their first occurrence.
2. Sort the suffixes of the segments by prefix doubling.
3. Each longest-common-prefix (LCP) interval of the suffix array is a maximal repeated run. Remove
   all but its first occurrence.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    dense_rank,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.llm.expressions import let, null_to_empty
from kerbside.llm.suffix_array import (
    explode_lcp_intervals,
    build_suffix_array,
    with_lcp,
)
from kerbside.operators.joins import join_lookup
from kerbside.sources.scratch import materialize

# Matches a newline before a non-blank line, so blank lines stay attached to the preceding line.
_LINE_BREAK = r"\n(?=[ \t\r]*[^ \t\r\n])"
_WHITE_SPACE = " \t\r\n"
_DOC_KEY = ["doc_id", "version"]
_LINE_KEY = [*_DOC_KEY, "line"]


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove all but the first occurrence of each repeated run of lines, by default of any length.

    Occurrences are ordered by document id, then by starting line, and are detected on the original
    input. Lines are compared with leading and trailing whitespace trimmed. Blank lines are kept or
    removed together with the preceding line.

    Raise `min_lines` to keep short runs, such as a lone closing brace in source code. A run with
    fewer lines is then removed only if it has at least `min_chars` characters.

    No rows are dropped, and null text stays null. Rows with the same id and text count as one
    document. Other ties on the id are broken by a hash of the text, and null ids sort last.

    Returns:
        The documents with deduplicated text, `n_lines` (non-blank lines in the input) and
        `n_removed_lines`. These two columns overwrite existing ones of the same name.
    """
    if min_lines < 1:
        raise ValueError("a run needs at least one line")
    rows = docs.select(
        coalesce(col(id_column).cast("long"), lit(2**63 - 1)).alias("doc_id"),
        xxhash64(text_column).alias("version"),
        struct("*").alias("row"),
    )
    text = col("row")[text_column]
    meets_min_length = (size("symbols") >= min_lines) | (col("n_chars") >= min_chars)
    segments = materialize(_find_repeated_runs(rows, text).filter(meets_min_length))
    first_occurrence = F.min(struct(*_LINE_KEY, "symbols", "chars")).alias("first")
    unique_segments = segments.groupBy(sha2(col("symbols").cast("string"), 256)).agg(
        first_occurrence
    )
    sequence_id = monotonically_increasing_id().alias("sequence")
    unique_segments = materialize(unique_segments.select("first.*", sequence_id))

    duplicates = segments.join(unique_segments, _LINE_KEY, "left_anti").select(
        *_LINE_KEY, size("symbols")
    )
    runs = _find_duplicate_occurrences(unique_segments, min_lines, min_chars).union(
        duplicates
    )
    joined = rows.join(materialize(_find_lines_to_remove(runs)), _DOC_KEY, "left")

    def build_output_row(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        deduped_text = array_join(
            transform(kept_indices, lambda i: get(lines, i)), "\n"
        )
        starts_blank = btrim(lines[0], lit(_WHITE_SPACE)) == ""
        return (
            col("row")
            .withField(
                text_column, when(isnull("removed"), text).otherwise(deduped_text)
            )
            .withField("n_lines", size(lines) - starts_blank.cast("long"))
            .withField("n_removed_lines", expr("coalesce(array_size(removed), 0L)"))
        )

    return joined.select(
        inline(array(let(split(null_to_empty(text), _LINE_BREAK), build_output_row)))
    )


def _find_repeated_runs(rows: DataFrame, text: Column) -> DataFrame:
    """Return maximal runs of repeated lines with their starting `line`, line ids and line lengths."""
    exploded = rows.select(
        *_DOC_KEY, posexplode(split(text, _LINE_BREAK)).alias("line", "wording")
    )
    trimmed = exploded.withColumn("wording", btrim("wording", lit(_WHITE_SPACE)))
    lines = trimmed.selectExpr(
        *_LINE_KEY, "unhex(md5(wording)) AS digest", "length(wording) AS chars"
    )
    lines = materialize(lines).filter("chars > 0")
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize(
        repeated.select("digest", monotonically_increasing_id().alias("symbol"))
    )

    lines_with_ids = join_lookup(lines, line_ids, ["digest"], "inner")
    segment_id = col("line") - dense_rank().over(
        Window.partitionBy(*_DOC_KEY).orderBy("line")
    )
    members = sort_array(collect_set(struct("line", "symbol", "chars"))).alias(
        "members"
    )
    return (
        lines_with_ids.withColumn("stretch", segment_id)
        .groupBy(*_DOC_KEY, "stretch")
        .agg(members)
        .selectExpr(
            *_DOC_KEY,
            "members[0].line AS line",
            "members.symbol AS symbols",
            "members.chars AS chars",
            "aggregate(members.chars, 0L, (total, n) -> total + n) AS n_chars",
        )
    )


def _find_duplicate_occurrences(
    unique_segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the position and `n_lines` of all but the first occurrence of each maximal repeated run.

    Intervals nested deeper than `min_lines` levels are redundant: each line of such a run is covered
    by a sub-run of at most `min_lines` lines that already meets the length threshold.
    """
    # Minimum number of lines needed from each offset to meet the length threshold.
    min_length_sql = f"""transform(chars, (_, offset) -> 1 + size(filter(
        slice(sequence(1, {min_lines}), 1, {min_lines - 1}),
        n -> aggregate(slice(chars, offset + 1, n), 0L, (total, x) -> total + x) < {min_chars})))"""
    starts = unique_segments.selectExpr(
        "sequence", *_LINE_KEY, f"posexplode({min_length_sql}) AS (offset, fewest)"
    )
    starts = starts.withColumn("line", col("line") + col("offset"))
    suffixes = with_lcp(build_suffix_array(unique_segments), unique_segments)
    suffixes = materialize(
        suffixes.join(starts, ["sequence", "offset"]).drop("sequence", "offset")
    )

    members = materialize(
        explode_lcp_intervals(suffixes, min_lines).filter("level >= fewest")
    )
    repeats = members.groupBy("level", "interval").agg(
        F.min(struct(*_LINE_KEY)).alias("first"), F.min("inner_lcp").alias("n_lines")
    )
    occurrences = join_lookup(
        members, repeats.filter("n_lines > 0"), ["level", "interval"], "inner"
    )
    return occurrences.filter(struct(*_LINE_KEY) != col("first")).select(
        *_LINE_KEY, "n_lines"
    )


def _find_lines_to_remove(runs: DataFrame) -> DataFrame:
    """Return each document's `removed` line numbers, trimming overlapping runs to avoid duplicates."""
    preceding_rows = (
        Window.partitionBy(*_DOC_KEY)
        .orderBy("line")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranges = runs.withColumn("end", (col("line") + col("n_lines")).cast("int"))
    trimmed = ranges.withColumn(
        "start", greatest("line", F.max("end").over(preceding_rows))
    )
    line_numbers = collect_list(sequence("start", col("end") - 1))
    return (
        trimmed.filter("start < end")
        .groupBy(*_DOC_KEY)
        .agg(flatten(line_numbers).alias("removed"))
    )
