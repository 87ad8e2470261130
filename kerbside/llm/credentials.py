"""Credential detection in text, including multi-part credentials that require corroboration.

A username, short password, random-looking string or host is a weak candidate: it is reported only
when a related credential part appears in the same scope. All candidates are located first, then
weak ones are interval-joined to their corroborating matches. Uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from kerbside.llm.expressions import let, null_to_empty, prefix_scan
from kerbside.operators.joins import join_lookup, ensure_size_estimate
from kerbside.sources.scratch import materialize


class Detector(NamedTuple):
    """A Java regex whose leftmost non-overlapping matches are credential candidates.

    A match is dropped if its capture `group` has fewer than `min_chars` characters. A detector with
    `needs` is weak: its matches are reported only in a scope with a candidate of one of those kinds.
    """

    kind: str
    pattern: str
    needs: Sequence[str] = ()
    group: int = 0
    min_chars: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_SECRET_KINDS = ("assign", "hex", "bare_key", "short_password")

DETECTORS = (
    Detector(
        "assign",
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=8,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}"),
    Detector("hex", "[0-9a-f]{32,}"),
    Detector(
        "bare_key",
        f"{_BASE64}{{40}}(?<!{_BASE64}{{41}})(?!{_BASE64})(?<=[A-Z].{{0,39}})(?<=[a-z].{{0,39}})",
        needs=("access", "account"),
    ),
    Detector(
        "short_password",
        rf"""(?i)p(?:assword|asswd|ass|wd){_ASSIGNMENT_PATTERN}[^\s"',;]{{3,}}""",
        needs=("account", "endpoint"),
    ),
    Detector(
        "account",
        rf"(?i)(?:user(?:_?name)?|login|(?:client|account|app|key)_?id){_ASSIGNMENT_PATTERN}[\w.@+-]{{2,}}",
        needs=_SECRET_KINDS,
    ),
    Detector(
        "endpoint",
        rf"""(?i)(?:(?:host|server|endpoint|url){_ASSIGNMENT_PATTERN}|jdbc:"""
        r"""|(?:postgres(?:ql)?|mysql|mongodb|redis|amqps?|sftp|ssh)://)[^\s"',;]{3,}""",
        needs=(*_SECRET_KINDS, "access"),
    ),
)

# A scope ends at a blank line, or before a section heading such as [production].
SCOPE_BOUNDARY_PATTERN = r"\n[ \t\r]*(?=\n|\[[^\]\n]{1,80}\][ \t\r]*\n)"

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def find_credentials(
    docs: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    text_column: str = "text",
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each detected credential.

    Spans cover the whole match and are sorted by start, then detector. Offsets are zero-based code
    points with exclusive ends. All strong matches are reported. A weak match is reported if no
    strong span covers it and its scope has a non-overlapping candidate of a required kind, at any
    distance.

    Null text is treated as empty. Spans depend only on the text, so duplicate rows are allowed and
    no id is required. An existing `spans` column is overwritten.
    """
    text = null_to_empty(text_column)
    rows = docs.select(struct("*"), text, sha2(text, 256)).toDF("row", "text", "doc")
    candidates = materialize(_find_candidates(rows, detectors))
    is_strong = col("detector").isin(
        [i for i, detector in enumerate(detectors) if not detector.needs]
    )
    findings = candidates.filter(is_strong).unionByName(
        _find_corroborated_candidates(candidates, detectors)
    )

    def to_span(finding: Column) -> Column:
        kind = get(lit([detector.kind for detector in detectors]), finding["detector"])
        return struct(
            kind.alias("kind"),
            *(finding[field].alias(field) for field in ("start", "end")),
        )

    sorted_findings = sort_array(collect_set(struct("start", "detector", "end")))
    spans = findings.groupBy("doc").agg(
        transform(sorted_findings, to_span).alias("spans")
    )
    joined = join_lookup(rows.drop("text"), ensure_size_estimate(spans), ["doc"])
    row = col("row").withField("spans", coalesce("spans", array().cast(_SPANS_SCHEMA)))
    return joined.select(row.alias("row")).select("row.*")


def redact(
    scanned_docs: DataFrame, text_column: str = "text", mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the text covered by `spans` with `mask`, merging overlaps. Null text stays null."""

    def mask_spans(max_ends: Column) -> Column:
        def build_masked_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            gap = substr(text_column, prev_end + 1, span["start"] - prev_end)
            return when(span["start"] >= prev_end, concat(gap, lit(mask)))

        suffix = substr(text_column, coalesce(array_max(max_ends), lit(0)) + 1)
        return concat(array_join(transform("spans", build_masked_segment), ""), suffix)

    running_max_ends = prefix_scan(col("spans.end"), greatest)
    return scanned_docs.withColumn(text_column, let(running_max_ends, mask_spans))


def _find_candidates(rows: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return each distinct text's candidates: `detector`, `start`, `end`, `scope` and `covered`.

    Spark returns regex matches without their offsets. The matches and the gaps between them make up
    the text, so offsets are computed as cumulative sums of their lengths.
    """
    all_detectors = [*detectors, Detector("scope_break", SCOPE_BOUNDARY_PATTERN)]

    def extract_matches(detector: Detector) -> Column:
        return regexp_extract_all("text", lit(detector.pattern), 0)

    def measure_matches(detector_index: int, matches: Column) -> Column:
        detector = all_detectors[detector_index]

        def measure_match(pair: Column, index: Column) -> Column:
            match, gap = pair["match"], pair["gap"]
            value = match
            if detector.group:
                value = regexp_extract(match, detector.pattern, detector.group)
            return struct(
                lit(detector_index).alias("detector"),
                index.alias("index"),
                length(gap).alias("gap"),
                length(match).alias("size"),
                (length(value) >= detector.min_chars).alias("valid"),
            )

        gaps = F.slice(split("text", detector.pattern), 1, size(matches))
        pairs = arrays_zip(matches.alias("match"), gaps.alias("gap"))
        return when(size(matches) > 0, transform(pairs, measure_match))

    def measure_if_matched(match_arrays: Column) -> Column:
        breaks = let(
            extract_matches(all_detectors[-1]),
            lambda matches: measure_matches(len(detectors), matches),
        )
        measurements = array(
            *(measure_matches(i, match_arrays[i]) for i in range(len(detectors))),
            breaks,
        )
        return when(
            size(flatten(match_arrays)) > 0, flatten(array_compact(measurements))
        )

    segments = rows.select(
        "doc", inline(let(array(*map(extract_matches, detectors)), measure_if_matched))
    )
    detector_window = Window.partitionBy("doc", "detector").orderBy("index")
    spans = segments.distinct().withColumn(
        "end", F.sum(col("gap") + col("size")).over(detector_window)
    )
    spans = spans.filter("valid").withColumn("start", col("end") - col("size"))

    doc_window = Window.partitionBy("doc").orderBy("start")
    is_break = col("detector") == len(detectors)
    is_strong = col("detector").isin(
        [i for i, detector in enumerate(detectors) if not detector.needs]
    )
    max_strong_end = F.max(when(is_strong, col("end")).otherwise(0)).over(doc_window)
    scope = count_if(is_break).over(doc_window)
    is_covered = max_strong_end >= col("end")
    return spans.select(
        "doc",
        "detector",
        "start",
        "end",
        scope.alias("scope"),
        is_covered.alias("covered"),
    ).filter(~is_break)


def _find_corroborated_candidates(
    candidates: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return weak candidates with a corroborating match in their scope. May contain duplicates.

    A corroborating match must end before the candidate or start after it. The minimum end and
    maximum start per kind and scope decide this exactly, which avoids a pairwise join.
    """
    index_by_kind = {detector.kind: index for index, detector in enumerate(detectors)}
    required_detectors = array(
        *(
            lit([index_by_kind[kind] for kind in detector.needs]).cast("array<int>")
            for detector in detectors
        )
    )
    join_keys = ["doc", "scope", "partner"]
    partners = candidates.withColumnRenamed("detector", "partner").groupBy(join_keys)
    bounds = partners.agg(
        F.min("end").alias("first_end"), F.max("start").alias("last_start")
    )

    weak_candidates = candidates.filter("NOT covered")
    weak_candidates = weak_candidates.withColumn(
        "partner", explode(get(required_detectors, "detector"))
    )
    corroborated = weak_candidates.join(bounds, join_keys).filter(
        "first_end <= start OR last_start >= end"
    )
    return corroborated.select(candidates.columns)
