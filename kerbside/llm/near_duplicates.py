"""Near-duplicate clustering using weighted MinHash LSH over TF-IDF shingles.

1. Count each shingle's document frequency over the whole corpus.
2. Prune documents whose shared shingles weigh too little to reach the similarity threshold. Compute
   banded consistent weighted samples for the rest, reducing exact duplicates to one document.
3. Verify the members of each LSH bucket against its most central document by exact weighted
   Jaccard similarity, and compute connected components from the resulting edges.
4. In buckets that still span several components, choose probes that form a vertex cover of the
   possible missing edges, and verify them against all other members.

The resulting classes are the same as with all-pairs verification in every bucket, without capping
bucket sizes or collecting a bucket in a single task.
"""

from __future__ import annotations

import hashlib
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    min_by,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.components import connected_components
from kerbside.llm.shards import SHARD_BYTES, Shard, ShardedCorpus, unpack_totals
from kerbside.llm.weighted_minhash import (
    TOLERANCE,
    band_keys,
    count_shingles,
    merge_similar_labels,
    weighted_samples,
)
from kerbside.operators.joins import join_lookup, split_by_keys
from kerbside.session import session_settings
from kerbside.sources.scratch import materialize

# `digest` identifies a weighted set. Later fields are set only for its first document in each shard.
_SKETCHES = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "total": pa.float64(),
        "unshared": pa.float64(),
        "n_bytes": pa.int64(),
        "bands": pa.list_(pa.int64()),
        "hashes": pa.binary(),
        "weights": pa.binary(),
    }
)
_FREE_SHUFFLES_AT_ONCE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SimilarityConfig(NamedTuple):
    """Similarity threshold, shingle weighting and LSH parameters for near-duplicate detection.

    A shingle that occurs in a fraction s of all documents is weighted by its term frequency times
    `1 + ln((1 + smoothing) / (s + smoothing))`. A smoothing of 0 gives standard TF-IDF, under which
    near-duplicates score as less similar the more of them there are. The default weights rare
    shingles almost equally while still down-weighting boilerplate.

    The default bands miss one in 20,000 pairs at similarity 0.8, and under one in a billion at 0.9.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    smoothing: float = 0.1
    n_bands: int = 25
    band_size: int = 5


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the minimum id in its near-duplicate component.

    Words are defined by `words.WORD_PATTERN`. Null text and text without words match nothing. Rows
    with the same id get the same class. Rows with a null id match nothing and get a null class.
    Other columns are ignored.
    """
    if not 0 < similarity.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    corpus = ShardedCorpus(docs, id_column, text_column, shard_bytes)
    frequencies = corpus.count_keys(partial(_document_frequencies, similarity))
    sketch_shard = partial(_compute_sketches, similarity, corpus.n_docs)
    with session_settings(docs.sparkSession, _FREE_SHUFFLES_AT_ONCE):
        sketches = materialize(
            corpus.deliver(frequencies, sketch_shard, from_arrow_schema(_SKETCHES))
        )

    first_doc = min_by(
        struct("doc_id", "unshared", "n_bytes", "bands"), "doc_id"
    ).alias("first")
    unique_docs = sketches.where("total IS NOT NULL").groupBy("digest").agg(first_doc)
    unique_docs = materialize(unique_docs.select("digest", "first.*"))
    exact_matches = join_lookup(
        sketches.where("digest IS NOT NULL").selectExpr("digest", "doc_id AS a"),
        unique_docs.selectExpr("digest", "doc_id AS b"),
        ["digest"],
        spread_by="a",
    )

    verify = partial(_verified_links, sketches, similarity.threshold, shard_bytes // 4)
    members = _bucket_members(unique_docs, similarity.threshold)
    classes = connected_components(
        exact_matches.select("a", "b").union(verify(_group_by_centre(members)))
    )
    unresolved = _find_unresolved_buckets(members, classes)
    if not unresolved.isEmpty():
        classes = _merge_classes(classes, connected_components(verify(unresolved)))
    return _with_label(sketches.select("doc_id"), classes).withColumnRenamed(
        "label", "class_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each class, preserving the input columns.

    Rows with the same id and text are deduplicated. Rows with a null id are otherwise kept.
    """
    classes = near_duplicate_classes(docs, similarity, id_column, text_column)
    rows = docs.select(
        col(id_column).cast("long").alias("doc_id"), struct("*").alias("row")
    )
    representatives = rows.join(
        classes.where("doc_id != class_id"), "doc_id", "left_anti"
    )
    hashed = representatives.withColumn("text", sha2(col("row")[text_column], 256))
    return hashed.dropDuplicates(["doc_id", "text"]).select("row.*")


def _document_frequencies(
    similarity: SimilarityConfig, shard: Shard
) -> tuple[np.ndarray, np.ndarray]:
    shingles = count_shingles(shard.data, shard.offsets, similarity.shingle_words)
    return shingles.hashes, np.bincount(shingles.index)


def _compute_sketches(
    similarity: SimilarityConfig, n_docs: int, shard: Shard, answers: pa.Table
) -> pa.Table:
    """Compute one row with the `_SKETCHES` schema for each document in a shard."""
    shingles = count_shingles(shard.data, shard.offsets, similarity.shingle_words)
    doc_freq = unpack_totals(answers)[shingles.index]
    smoothing = similarity.smoothing
    weights = shingles.count * (
        1 + np.log((1 + smoothing) / (doc_freq / n_docs + smoothing))
    )
    totals = np.bincount(shingles.doc, weights, len(shard.ids))
    unshared = np.bincount(shingles.doc, weights * (doc_freq == 1), len(shard.ids))
    is_candidate = (totals > 0) & (
        unshared <= (1 - similarity.threshold + TOLERANCE) * totals
    )
    offsets = np.searchsorted(shingles.doc, np.arange(len(shard.offsets)))

    rows = [{"doc_id": doc_id} for doc_id in shard.ids.to_pylist()]
    seen_digests = set()
    for doc in np.flatnonzero(
        is_candidate & shard.ids.is_valid().to_numpy(zero_copy_only=False)
    ):
        doc_slice = slice(offsets[doc], offsets[doc + 1])
        hashes = shingles.hashes[shingles.index[doc_slice]]
        is_shared = doc_freq[doc_slice] > 1
        digest = hashlib.sha256(
            hashes.tobytes() + shingles.count[doc_slice].tobytes()
        ).digest()
        rows[doc]["digest"] = digest
        if digest not in seen_digests:
            seen_digests.add(digest)
            n_samples = similarity.n_bands * similarity.band_size
            samples = weighted_samples(hashes, weights[doc_slice], n_samples)
            rows[doc].update(
                total=totals[doc],
                unshared=unshared[doc] / totals[doc],
                n_bytes=16 * is_shared.sum(),
                bands=band_keys(samples, similarity.n_bands),
                hashes=hashes[is_shared].tobytes(),
                weights=weights[doc_slice][is_shared].tobytes(),
            )
    return pa.Table.from_pylist(rows, _SKETCHES)


def _bucket_members(unique_docs: DataFrame, threshold: float) -> DataFrame:
    """Return each bucket's documents except its `centre`, which has the lowest unshared fraction.

    Two documents that each have a fraction u of unshared weight have a similarity of at most
    (1 - u) / (1 + u). Every edge therefore has an `anchor`: an endpoint whose bound meets the threshold.
    """
    members = unique_docs.selectExpr(
        "explode(bands) AS bucket", "doc_id", "unshared", "n_bytes"
    )
    centres = members.groupBy("bucket").agg(
        F.min(struct("unshared", "doc_id"))["doc_id"].alias("centre"),
        count("*").alias("n"),
    )
    candidates = join_lookup(
        members, centres.where("n > 1"), ["bucket"], "inner", spread_by="doc_id"
    )
    is_anchor = col("unshared") <= (1 - threshold) / (1 + threshold) + 2 * TOLERANCE
    non_centres = candidates.where("doc_id != centre").withColumn("anchor", is_anchor)
    return materialize(non_centres.drop("unshared", "n"))


def _group_by_centre(members: DataFrame) -> DataFrame:
    """Build one comparison group per centre from all its buckets, with the centre as the probe."""
    non_centres = members.selectExpr(
        "centre AS group", "doc_id", "n_bytes", "false AS probe"
    )
    centres = members.selectExpr("centre", "centre", "1", "true")
    return materialize(
        non_centres.union(centres).distinct().withColumn("label", col("doc_id"))
    )


def _find_unresolved_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Build a comparison group for each bucket that could still connect two classes.

    Any such edge has an endpoint outside the bucket's largest class and an endpoint that is an
    anchor. The smaller of these two sets is used as the probes. This keeps the probe count low both
    for many copies of one text and for many templated pages with some unique content each.
    """
    labelled = materialize(_with_label(members, classes))
    class_stats = labelled.groupBy("bucket", "label").agg(
        count("*").alias("n"),
        count_if("anchor").alias("n_anchors"),
        bit_xor(xxhash64("doc_id")).alias("who"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        (F.sum("n") - F.max("n")).alias("n_outsiders"),
        F.sum("n_anchors").alias("n_anchors"),
        bit_xor("who").alias("who"),
        F.max(struct("n", "label"))["label"].alias("largest"),
    )
    use_anchors = expr("n_anchors < n_outsiders").alias("by_anchors")
    # Different bands often produce buckets with identical members, so deduplicate them.
    grouped = bucket_stats.where("n_outsiders > 0 AND n_anchors > 0").groupBy(
        "who", "largest", use_anchors
    )
    unique_buckets = grouped.agg(F.min("bucket").alias("bucket"))
    rows = join_lookup(
        labelled, materialize(unique_buckets), ["bucket"], "inner", spread_by="doc_id"
    )
    probe_sql = "if(by_anchors, anchor, label != largest) AS probe"
    return materialize(
        rows.selectExpr("bucket AS group", "doc_id", "n_bytes", probe_sql, "label")
    )


def _merge_classes(classes: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Merge components according to `root_mapping`, relabelling their members in a single join."""
    joined = join_lookup(
        classes, root_mapping.toDF("root", "new_root"), ["root"], spread_by="node"
    )
    return joined.selectExpr("node", "coalesce(new_root, root) AS root").union(
        root_mapping
    )


def _with_label(rows: DataFrame, classes: DataFrame) -> DataFrame:
    joined = rows.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("label", coalesce("root", "doc_id")).drop("root")


def _verified_links(
    sketches: DataFrame, threshold: float, tile_bytes: int, groups: DataFrame
) -> DataFrame:
    """Compare each group's probes with all its documents and return edges between matching labels.

    Probes and non-probes are partitioned into tiles of up to about `tile_bytes`, one tile pair per
    task. Small probe sets are cheap to replicate, so non-probe tiles then shrink for more parallelism.
    Each task emits star graphs around its minimum labels, reducing connected-components iterations.
    """
    probe_bytes_sql = "sum(if(probe, n_bytes, 0))"
    non_probe_tile_bytes_sql = (
        f"least(greatest({probe_bytes_sql}, {tile_bytes} / 64), {tile_bytes})"
    )
    tile_counts = groups.groupBy("group").agg(
        expr(f"ceil({probe_bytes_sql} / {tile_bytes})").alias("n_probing"),
        expr(f"ceil(sum(if(probe, 0, n_bytes)) / {non_probe_tile_bytes_sql})").alias(
            "n_probed"
        ),
    )
    # The first non-probe tile shares an index with the last probe tile, so a small group is one task.
    tile_sql = """if(probe, pmod(xxhash64(doc_id), n_probing),
                 n_probing - 1 + pmod(xxhash64(doc_id), n_probed))"""
    last_partner_sql = "n_probing - 1 + if(probe, greatest(n_probed - 1, 0), 0)"
    tiled = join_lookup(
        groups, tile_counts, ["group"], "inner", spread_by="doc_id"
    ).selectExpr(
        "group",
        "doc_id",
        "label",
        "probe",
        f"{tile_sql} AS tile",
        f"explode(sequence(0, {last_partner_sql})) AS partner",
    )
    vectors = sketches.where("total IS NOT NULL").select(
        "doc_id", "total", "hashes", "weights"
    )
    vectors, _ = split_by_keys(vectors, groups, ["doc_id"])

    def compare_tiles(rows: pa.Table) -> pa.Table:
        merged_labels = merge_similar_labels(
            *(rows[name].to_numpy() for name in ("label", "probe", "total")),
            [np.frombuffer(buffer, np.uint64) for buffer in rows["hashes"].to_pylist()],
            [
                np.frombuffer(buffer, np.float64)
                for buffer in rows["weights"].to_pylist()
            ],
            threshold,
        )
        edges = pa.table({"a": rows["label"], "b": merged_labels})
        return edges.filter(rows["label"].to_numpy() != merged_labels)

    tile_pair = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    tasks = (
        tiled.withColumns(tile_pair)
        .join(vectors, "doc_id")
        .groupBy("group", *tile_pair)
    )
    return tasks.applyInArrow(compare_tiles, "a long, b long")
