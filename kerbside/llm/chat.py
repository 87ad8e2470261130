"""Normalize chat records in different layouts to canonical turns and render them as training text.

A record's layout is detected from a hash of its nested field paths, which selects a declarative
mapping. Conversion runs row by row using built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat,
    create_map,
    flatten,
    get,
    is_variant_null,
    length,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    schema_of_variant,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)

from kerbside.llm.expressions import let, null_to_empty, prefix_scan, expand_struct

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


class Turn(NamedTuple):
    """Maps the fields at the given dotted paths to a single turn, joining them with blank lines."""

    role: str
    required: Sequence[str] = ()
    optional: Sequence[str] = ()

    def read(self, record: Column) -> Column:
        """Return the turn in an array, or an empty array if it has no text or required paths."""
        fields = array(
            *(_extract_text(record, path) for path in (*self.required, *self.optional))
        )
        text = array_join(array_remove(fields, ""), "\n\n")
        turns = array(_build_turn(lit(self.role), text))
        return (
            turns if self.required else F.filter(turns, lambda turn: turn["text"] != "")
        )


class TurnList(NamedTuple):
    """Maps each element of the array at `path` to a turn, normalizing role names with `roles`."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = {}
    optional: Sequence[str] = ()

    @property
    def required(self) -> Sequence[str]:
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def read(self, record: Column) -> Column:
        """Extract the turns in their original order."""

        def read_turn(element: Column) -> Column:
            role = raw_role = _extract_text(element, self.role)
            for alias, canonical in self.roles.items():
                role = when(raw_role == alias, canonical).otherwise(role)
            return _build_turn(role, _extract_text(element, self.text))

        return transform(
            try_variant_get(record, f"$.{self.path}", "array<variant>"), read_turn
        )


Layouts = Mapping[str, Sequence[Turn | TurnList]]

_SYSTEM_TURN = Turn("system", optional=["system"])
LAYOUTS: Layouts = {
    "messages": [_SYSTEM_TURN, TurnList("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        TurnList(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", ["instruction"], optional=["input"]),
        Turn("assistant", ["output"]),
    ],
    "prompt": [
        _SYSTEM_TURN,
        Turn("user", ["prompt"]),
        Turn("assistant", ["completion"]),
    ],
    "question": [Turn("user", ["question.text"]), Turn("assistant", ["answer.text"])],
}


class ChatTemplate(NamedTuple):
    """Template that renders each turn as `start`, role, `separator`, text and `end`.

    The three delimiters and the `reserved` strings are control strings. Within a role or text,
    each is escaped with a backslash after its first character, and backslashes are doubled.
    """

    start: str = "<|role|>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>")

    def escape(self, text: Column) -> Column:
        """Escape all control strings and backslashes in the text."""
        controls = (self.start, self.separator, self.end, *self.reserved)
        first_chars = {control[:1] for control in controls}
        # These rules prevent control strings from overlapping or forming across the boundary
        # between text and a delimiter.
        if any(len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in controls):
            raise ValueError(
                "control strings need two or more characters, no backslash, "
                "and first characters that occur nowhere else in them"
            )
        patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in controls
        ]
        return regexp_replace(
            null_to_empty(text), "|".join([r"\\", *patterns]), r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse the escaping applied by `escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def with_turns(
    records: DataFrame, column: str = "record", layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add `fingerprint`, `layout` and canonical `turns` from a JSON, variant or struct column.

    The fingerprint is the SHA-256 of the record's non-null field paths that any layout uses, so
    metadata and field order don't affect it. `layout` and `turns` are null for records that are
    null, malformed, match no layout or mix fields from two layouts. A null role or text becomes an
    empty string, and multi-part content is concatenated from each part's `text` field. Each input
    row produces one output row. Existing columns with the same names are overwritten.
    """
    layout_names = _layouts_by_fingerprint(layouts)
    all_specs = [spec for specs in layouts.values() for spec in specs]
    known_paths = sorted(
        {path for spec in all_specs for path in (*spec.required, *spec.optional)}
    )
    depth = max(path.count(".") + 1 for path in known_paths)
    layout_lookup = create_map(
        *(lit(text) for entry in layout_names.items() for text in entry)
    )

    def normalize_record(record: Column) -> Column:
        def build_result(fingerprint: Column) -> Column:
            layout = try_element_at(layout_lookup, fingerprint)
            turns = lit(None).cast(TURNS_SCHEMA)
            for name, specs in layouts.items():
                layout_turns = concat(*(spec.read(record) for spec in specs))
                turns = when(layout == name, layout_turns).otherwise(turns)
            return struct(
                fingerprint.alias("fingerprint"),
                layout.alias("layout"),
                turns.alias("turns"),
            )

        paths = array_intersect(lit(known_paths), _field_paths(record, depth))
        return let(sha2(array_join(paths, "\n"), 256), build_result)

    return expand_struct(records, let(_as_variant(records, column), normalize_record))


def find_unknown_layouts(
    records: DataFrame,
    column: str = "record",
    layouts: Layouts = LAYOUTS,
    depth: int = 3,
) -> DataFrame:
    """Count records that match no layout as `n_records`, grouped by their field `paths`."""
    parsed_df = with_turns(records.select(col(column).alias("record")), layouts=layouts)
    paths = let(
        _as_variant(parsed_df, "record"), lambda record: _field_paths(record, depth)
    )
    unmatched_df = parsed_df.filter("layout IS NULL").select(
        sort_array(paths).alias("paths")
    )
    return unmatched_df.groupBy("paths").agg(F.count("*").alias("n_records"))


def apply_chat_template(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render `turns` as training text in `formatted`, and add its loss mask as `loss_spans`.

    Spans cover the text of turns whose role is in `loss_roles`. Offsets are zero-based and
    end-exclusive, in code points (`start`, `end`) and UTF-8 bytes (`byte_start`, `byte_end`). Null
    `turns` produce null outputs; a null role or text is treated as empty. Existing columns with
    the same names are overwritten.
    """

    def escape_turn(turn: Column) -> Column:
        role = template.escape(turn["role"])
        header = concat(lit(template.start), role, lit(template.separator))
        text = template.escape(turn["text"])
        is_loss_role = turn["role"].isin(list(loss_roles))
        return struct(
            header.alias("head"), text.alias("text"), is_loss_role.alias("trained")
        )

    def get_offsets(
        turns: Column, len_fn: Callable[[Column], Column], prefix: str
    ) -> list[Column]:
        suffix_len = len_fn(lit(template.end))
        lengths = transform(
            turns, lambda turn: len_fn(turn["head"]) + len_fn(turn["text"]) + suffix_len
        )
        ends = transform(
            prefix_scan(lengths, lambda acc, x: acc + x),
            lambda total: total - suffix_len,
        )
        starts = zip_with(ends, turns, lambda end, turn: end - len_fn(turn["text"]))
        return [starts.alias(f"{prefix}start"), ends.alias(f"{prefix}end")]

    def render_turns(turns: Column) -> Column:
        texts = transform(
            turns, lambda t: concat(t["head"], t["text"], lit(template.end))
        )
        spans = arrays_zip(
            *get_offsets(turns, length, ""), *get_offsets(turns, octet_length, "byte_")
        )
        loss_spans = F.filter(spans, lambda _, index: get(turns, index)["trained"])
        return struct(
            array_join(texts, "").alias("formatted"), loss_spans.alias("loss_spans")
        )

    return expand_struct(df, let(transform("turns", escape_turn), render_turns))


def parse_formatted(
    formatted: Column | str, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Parse formatted training text back into turns."""

    def parse_turn(turn: Column) -> Column:
        header, text = (
            substring_index(turn, template.separator, count) for count in (1, -1)
        )
        role = substr(header, lit(len(template.start) + 1))
        return _build_turn(template.unescape(role), template.unescape(text))

    return transform(
        array_remove(split(formatted, re.escape(template.end)), ""), parse_turn
    )


def extract_loss_texts(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return an array of the unescaped substrings of `formatted` covered by `loss_spans`."""

    def extract_spans(data: Column) -> Column:
        def decode_span(span: Column) -> Column:
            span_bytes = substr(
                data, span["byte_start"] + 1, span["byte_end"] - span["byte_start"]
            )
            return template.unescape(span_bytes.cast("string"))

        return transform("loss_spans", decode_span)

    return let(col("formatted").cast("binary"), extract_spans)


def _build_turn(role: Column, text: Column) -> Column:
    return struct(null_to_empty(role).alias("role"), null_to_empty(text).alias("text"))


def _as_variant(records: DataFrame, column: str) -> Column:
    data_type = records.select(column).dtypes[0][1]
    if data_type in ("string", "void"):
        return try_parse_json(column)
    return col(column) if data_type == "variant" else to_variant_object(column)


def _extract_text(record: Column, path: str) -> Column:
    def get_part_text(part: Column) -> Column:
        plain_text = when(schema_of_variant(part) == "STRING", part.cast("string"))
        return coalesce(try_variant_get(part, "$.text", "string"), plain_text)

    parts = transform(
        try_variant_get(record, f"$.{path}", "array<variant>"), get_part_text
    )
    return coalesce(
        array_join(parts, ""), try_variant_get(record, f"$.{path}", "string")
    )


def _field_paths(value: Column, depth: int) -> Column:
    """Return the distinct paths of an object's non-null fields: `a`, `a.b` or `a[].b` in arrays."""
    empty_array = array().cast("array<string>")

    def expand_field(field: Column) -> Column:
        elements = field["value"].try_cast("array<variant>")
        prefix = concat(field["key"], when(elements.isNull(), ".").otherwise("[]."))
        children = coalesce(elements, array(field["value"]))
        child_paths = transform(children, lambda child: _field_paths(child, depth - 1))
        subpaths = array_distinct(flatten(child_paths))
        return array_append(
            transform(subpaths, lambda path: concat(prefix, path)), field["key"]
        )

    entries = map_entries(value.try_cast("map<string, variant>"))
    fields = F.filter(entries, lambda field: ~is_variant_null(field["value"]))
    paths = flatten(transform(fields, expand_field)) if depth > 1 else fields["key"]
    return coalesce(paths, empty_array)


def _layouts_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    """Map fingerprints to layout names, with one entry per subset of a layout's optional paths."""
    layout_names = {}
    for name, specs in layouts.items():
        required = {path for spec in specs for path in spec.required}
        optional = {path for spec in specs for path in spec.optional}
        for size in range(len(optional) + 1):
            for subset in combinations(optional, size):
                paths = sorted(required.union(subset))
                fingerprint = hashlib.sha256("\n".join(paths).encode()).hexdigest()
                existing_name = layout_names.setdefault(fingerprint, name)
                if existing_name != name:
                    raise ValueError(
                        f"layouts {existing_name!r} and {name!r} both read {paths}"
                    )
    return layout_names
