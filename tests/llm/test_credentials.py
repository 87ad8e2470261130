"""Test credential detection against a brute-force reference. All keys, names and hosts are fake."""

from __future__ import annotations

import random
import re

import pytest
import regex

from kerbside.llm.credentials import (
    DETECTORS,
    SCOPE_BOUNDARY_PATTERN,
    find_credentials,
    redact,
)
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns

ACCESS = "AKIA" + "MADEUP00" * 2
BARE_KEY = "MadeUp/Key" * 4
HEX = "0123abcd" * 4


def find_credentials_brute_force(text):
    text = text or ""
    boundaries = [match.start() for match in re.finditer(SCOPE_BOUNDARY_PATTERN, text)]
    candidates = [
        (
            match.start(),
            detector_idx,
            match.end(),
            sum(pos <= match.start() for pos in boundaries),
        )
        for detector_idx, detector in enumerate(DETECTORS)
        for match in regex.finditer(detector.pattern, text, regex.ASCII)
        if len(match[detector.group]) >= detector.min_chars
    ]
    for start, detector_idx, end, scope in sorted(candidates):
        required_kinds = DETECTORS[detector_idx].needs
        covered = any(
            not DETECTORS[i].needs and lo <= start and end <= hi
            for lo, i, hi, _ in candidates
        )
        has_companion = any(
            DETECTORS[i].kind in required_kinds
            and other_scope == scope
            and 0 <= max(lo - end, start - hi)
            for lo, i, hi, other_scope in candidates
        )
        if not required_kinds or has_companion and not covered:
            yield DETECTORS[detector_idx].kind, start, end


def detect_credential_kinds(spark, texts):
    rows = (
        find_credentials(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    return [[span.kind for span in row.spans] for row in rows]


@pytest.mark.parametrize(("session", "seed"), [("spark", 200), ("large_scale", 7)])
def test_spans_match_brute_force(request, session, seed):
    spark = request.getfixturevalue(session)
    rng = random.Random(seed)
    fragments = [
        ACCESS,
        BARE_KEY,
        HEX,
        "user=ann",
        "pwd: 'x9z'",
        "Token = ",
        "host=a.test",
        "secret",
    ]
    fragments += [
        " ",
        " ",
        ", ",
        "\n",
        "\n \n",
        "\n[prod]\n",
        "🙂",
        "password=short",
        "=",
        "filler " * 9,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(500)),
    ]
    key_pair = f"{ACCESS} {BARE_KEY}"
    texts += ["é " * 300_000 + key_pair, "f" * 200_000, *[key_pair] * 200]
    docs = documents(spark, [(None, text) for text in texts])
    results = find_credentials(docs).collect()
    assert len(results) == len(texts)
    for row in results:
        assert list(map(tuple, row.spans)) == list(
            find_credentials_brute_force(row.text)
        ), row.text


def test_strong_detectors_enforce_minimum_lengths(spark):
    too_short = ["TOKEN=1234567", ACCESS[:15], HEX[:31], "token=secret = 12345678"]
    long_enough = ["\"Api_Key\" : '12345678'", ACCESS[:16], HEX, f"secret={HEX}"]
    expected = [[]] * 4 + [["assign"], ["access"], ["hex"], ["assign", "hex"]]
    assert detect_credential_kinds(spark, too_short + long_enough) == expected


def test_weak_candidates_require_companion_match_in_same_scope(spark):
    cases = {
        BARE_KEY: [],
        "user=ann host=db.example": [],
        f"{ACCESS}{' ' * 200}{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS}{' ' * 201}{BARE_KEY}": ["access", "bare_key"],
        f"{BARE_KEY}{' ' * 100_000}{ACCESS}": ["bare_key", "access"],
        f"{ACCESS}\n\n{BARE_KEY}": ["access"],
        "user=ann\npwd=abc": ["account", "short_password"],
        "user=ann\n[other]\npwd=abc": [],
        "redis://cache.example password=longenough": ["endpoint", "assign"],
    }
    assert detect_credential_kinds(spark, cases) == list(cases.values())


def test_detects_secret_key_after_long_session_token(spark):
    # Synthetic AWS profile with fake credentials.
    profile = "[default]\naws_access_{}\naws_session_{}\naws_secret_access_key = {}\n"
    text = profile.format(
        f"key_id = {ACCESS}", f"token = {'MadeUpToken' * 70}", BARE_KEY
    )
    redacted_df = redact(find_credentials(documents(spark, [(1, text)])), mask="*")
    expected = (
        ["account", "access", "assign", "bare_key"],
        profile.format("*", "*", "*"),
    )
    assert_rows(redacted_df.select("spans.kind", "text"), [expected])


def test_redaction_masks_overlapping_spans_once(spark):
    rows = [(1, f"🙂 token={HEX}, then {ACCESS}"), (2, "nothing"), (3, None)]
    redacted_df = redact(find_credentials(documents(spark, rows)), mask="*").select(
        "doc_id", "text"
    )
    assert_rows(redacted_df, [(1, "🙂 *, then *"), *rows[1:]])


def test_empty_input_conflicting_columns_and_physical_plan(spark):
    assert find_credentials(documents(spark, [])).count() == 0
    result_df = find_credentials(with_conflicting_columns(documents(spark, [(1, HEX)])))
    assert_rows(
        result_df.select("spans.kind", "start", "row"), [(["hex"], "mine", "mine")]
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
