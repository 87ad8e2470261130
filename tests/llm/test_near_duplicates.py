"""Test weighted MinHash, connected components and near-duplicate clustering against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from kerbside.llm import near_duplicates
from kerbside.llm.components import connected_components
from kerbside.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from kerbside.llm.weighted_minhash import merge_similar_labels, weighted_samples
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def find_component_roots(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def cluster_near_duplicates_brute_force(rows, config):
    def count_shingles(text):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
        size = min(config.shingle_words, len(words))
        return Counter(zip(*(words[i:] for i in range(size))))

    def compute_tfidf(counts):
        smoothing = config.smoothing
        inverse_freq = {
            s: (1 + smoothing) / (doc_freq[s] / len(rows) + smoothing) for s in counts
        }
        return Counter(
            {s: n * (1 + math.log(inverse_freq[s])) for s, n in counts.items()}
        )

    doc_freq = Counter(shingle for _, text in rows for shingle in count_shingles(text))
    vectors = [
        (doc_id, compute_tfidf(count_shingles(text)))
        for doc_id, text in rows
        if doc_id is not None
    ]
    roots = find_component_roots(
        (i, j)
        for (i, a), (j, b) in combinations(vectors, 2)
        if not a.keys().isdisjoint(b.keys())
        and (a & b).total() >= (config.threshold - 1e-9) * (a | b).total()
    )
    return [(doc_id, roots.get(doc_id, doc_id)) for doc_id, _ in rows]


@pytest.mark.parametrize("size", [3, 40, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size, np.uint64)
    weights_a = rng.lognormal(1, 1, size)
    weights_b = weights_a * rng.lognormal(0, 0.4, size)
    collisions = [
        weighted_samples(salted, weights_a, 500)
        == weighted_samples(salted[:0:-1], weights_b[:0:-1], 500)
        for salted in hashes + rng.integers(0, 2**64, (80, 1), np.uint64)
    ]
    weights_b[0] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(collisions) == pytest.approx(similarity, abs=0.01)


@pytest.mark.parametrize("session", ["spark", "large_scale"])
def test_connected_components_of_paths_stars_and_self_loops(request, session):
    path = random.Random(1).sample(range(-20, 20), 24)
    edges = [
        *zip(path, path[1:]),
        *((500, n) for n in range(100, 600)),
        (900, 900),
        (900, None),
    ]
    edges_df = request.getfixturevalue(session).createDataFrame(edges, "a long, b long")
    assert_rows(
        connected_components(edges_df), find_component_roots(edges[:-1]).items()
    )


def test_transitive_near_duplicates_get_minimum_label():
    hashes = [
        np.arange(start, start + 20, dtype=np.uint64) for start in (0, 2, 4, 6, 90)
    ]
    labels = np.array([7, 9, 8, 3, 1])
    probes = np.array([False, True, True, False, True])
    merged = merge_similar_labels(
        labels, probes, np.full(5, 20.0), hashes, [np.ones(20)] * 5, 0.8
    )
    assert merged.tolist() == [3, 3, 3, 3, 1]


def test_merging_clusters_reassigns_members_to_new_root(large_scale):
    members = range(100, 700)
    clusters = [*((node, 9) for node in members), (5, 4), (3, 2)]
    merges = [(9, 2), (8, 2)]
    dfs = (
        large_scale.createDataFrame(rows, "node long, root long")
        for rows in (clusters, merges)
    )
    expected = [(5, 4), *((node, 2) for node in (3, 8, 9, *members))]
    assert_rows(near_duplicates._merge_classes(*dfs), expected)


@pytest.mark.parametrize(
    ("session", "similarity", "shard_bytes"),
    [
        ("spark", SimilarityConfig(), 2**23),
        ("large_scale", SimilarityConfig(0.7, 3, 0, 40, 3), 100_000),
    ],
)
def test_clusters_match_brute_force(request, session, similarity, shard_bytes):
    spark = request.getfixturevalue(session)
    rng = random.Random(2)
    base_text = generate_prose(rng, 150)
    revisions = [generate_prose(rng, 120)]
    for _ in range(25):
        revisions.append(replace_random_words(rng, revisions[-1], rng.randint(1, 3)))
    # Edits shared by two documents add no unique-shingle weight, so buckets contain false positives.
    variants = [replace_random_words(rng, base_text, 5) for _ in range(15)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE!",
        *revisions,
        *variants,
        *(f"{text} more" for text in variants),
    ]
    texts += [replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(70)]
    texts += [generate_prose(rng, rng.randrange(1, 90)) for _ in range(40)]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -9),
        (None, base_text),
        (700, base_text),
        (700, base_text),
        (700, "one"),
    ]
    clusters_df = near_duplicate_classes(
        documents(spark, rows), similarity, shard_bytes=shard_bytes
    )
    assert_rows(clusters_df, cluster_near_duplicates_brute_force(rows, similarity))


def test_boilerplate_has_lower_weight_than_rare_text(spark):
    rng = random.Random(3)
    boilerplate = generate_prose(rng, 200)
    rare_text = generate_prose(rng, 200)
    rows = [
        (i, f"{boilerplate if i < 40 else rare_text} {generate_prose(rng, 15)}")
        for i in range(42)
    ]
    clusters_df = near_duplicate_classes(documents(spark, rows))
    assert_rows(clusters_df, [(i, min(i, 40)) for i in range(42)])


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    def record_probes(sketches, threshold, tile_bytes, groups):
        probe_ids.append({row.doc_id for row in groups.filter("probe").collect()})
        return original_verify(sketches, threshold, tile_bytes, groups)

    probe_ids = []
    original_verify = near_duplicates._verified_links
    monkeypatch.setattr(near_duplicates, "_verified_links", record_probes)
    rng = random.Random(5)
    template = generate_prose(rng, 200)
    pages = [
        f"{template} {generate_prose(rng, 9 if i < 20 else 11)}" for i in range(120)
    ]
    # Only the last three pages have a near-duplicate. All other pairs have similarity around 0.75.
    rows = list(
        enumerate(pages + [f"{page} {generate_prose(rng, 3)}" for page in pages[-3:]])
    )
    expected = [(i, i if i < 120 else i - 3) for i, _ in rows]
    assert cluster_near_duplicates_brute_force(rows, SimilarityConfig()) == expected
    assert_rows(near_duplicate_classes(documents(spark, rows)), expected)
    assert len(probe_ids) == 2 and probe_ids[1] <= set(range(117, 123))


def test_keeps_one_document_per_cluster(spark):
    rng = random.Random(4)
    text = generate_prose(rng, 80_000)
    rows = [
        (3, text),
        (3, text),
        (4, replace_random_words(rng, text, 200)),
        (5, None),
        (6, None),
        (None, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "class_id"),
        [(n, "mine") for n in (3, 5, 6, None)],
    )


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
