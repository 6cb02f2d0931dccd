"""Exact Jaccard self-join on word shingles using grouped prefix filtering (Bouros et al., 2012).

1. Each set's shingles are sorted by ascending document frequency. Two sets can only reach the
   threshold if their prefixes overlap. A shingle unique to one document cannot match, so it only
   counts towards the set size, and most documents are filtered out here.
2. Identical sets are deduplicated, and sets with the same size and prefix are grouped.
3. Only groups are indexed and filtered. Each prefix shingle maps to a hub, the most central set
   containing it, and groups that pass the size and positional filters go into that hub's bucket.
   Any two groups that can match share a bucket, yet each group is in only a few buckets.
4. Buckets are split into tiles of bounded size. A task pairs the groups of a tile, expands the
   pairs to their members, and verifies those candidates.

Candidate pairs are never shuffled, and no bucket has to fit into a single task.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastekin.llm.arrays import (
    lengths_to_offsets,
    get_positions_in_row,
    get_row_indices,
    to_binary,
)
from tastekin.llm.blocks import Block, BlockedCorpus, Lookup
from tastekin.llm.set_overlaps import SetChunk, similarities, find_spanning_edges
from tastekin.llm.staging import stage, stage_with_count
from tastekin.llm.words import shingle_sets
from tastekin.operators.graphs import connected_components
from tastekin.operators.joins import broadcast_if_small, salted_join
from tastekin.operators.ranking import first_per_group
from tastekin.sources.scratch import discard

# A chunk holds ``chunk_sets`` sets, or fewer if the sets have more shingles than this.
_SHINGLES_PER_SET = 1024


class JaccardJoin:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Shingles have ``shingle_words`` words, and a shorter text is a single shingle. A text without
    words has an empty set and links to nothing. Rows with a null id are excluded. Rows that share
    an id keep their own sets and count as linked. ``chunk_sets`` bounds the work per task and does
    not affect results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        chunk_sets: int = 512,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be in (0, 1]"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._chunk_sets = chunk_sets
        self._profiles = _profiles(docs, shingle_words, self._threshold)
        self._sets = stage(
            first_per_group(
                self._profiles.filter("prefix_size > 0"), ["fingerprint"], ["doc_id"]
            )
            .withColumn("set_id", F.monotonically_increasing_id())
            .withColumn("group_id", F.xxhash64("size", "prefix"))
        )
        self._buckets = _buckets(self._sets, self._threshold)

    def members(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative`` (min id with the same non-empty set)."""
        singletons = self._profiles.filter("prefix_size = 0")
        rows = singletons.select("doc_id", "size", "doc_id").union(self._copies())
        return rows.toDF("doc_id", "n_shingles", "representative")

    def links(self) -> DataFrame:
        """Return every edge between representatives: ``id < other_id`` and their ``similarity``."""
        edges = self._verify(
            self._buckets.withColumn("open", F.lit(True)), every_pair=True
        )
        return edges.filter("id != other_id").drop("hub").distinct()

    def components(self) -> DataFrame:
        """Return each row's ``doc_id, n_shingles, component_id`` (the component's smallest id).

        Members of an oversized bucket are first verified against its hub. Those that match it are
        already connected and are not compared with each other, so a large cluster of
        near-duplicates takes linear time.
        """
        bucket_sizes = self._buckets.groupBy("hub").agg(
            F.expr(f"{self._chunks('true')} AS chunks")
        )
        hot_hubs, count = stage_with_count(bucket_sizes.filter("chunks > 1"))
        edges = self._copies().selectExpr("doc_id AS id", "representative AS other_id")
        buckets = self._buckets.withColumn("open", F.lit(True))
        if count:
            hot_buckets = self._buckets.join(
                broadcast_if_small(hot_hubs, count), "hub", "left_semi"
            )
            hub_edges = stage(
                self._verify(hot_buckets.selectExpr("*", "set_id = hub AS open"))
            )
            connected = hub_edges.selectExpr(
                "hub", "explode(array(id, other_id)) AS doc_id"
            ).distinct()
            flagged = self._buckets.join(
                connected.withColumn("open", F.lit(False)), ["hub", "doc_id"], "left"
            )
            buckets = stage(flagged.fillna({"open": True}))
            edges = edges.union(hub_edges.drop("hub"))
        labels = connected_components(edges.union(self._verify(buckets).drop("hub")))
        return self._profiles.join(
            labels, F.col("doc_id") == F.col("id"), "left"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component, doc_id) AS component_id",
        )

    def discard(self) -> None:
        """Free the staged tables. Results that have not been saved become unreadable."""
        discard(self._profiles, self._sets, self._buckets)

    def _copies(self) -> DataFrame:
        rows = self._profiles.filter("prefix_size > 0").select(
            "fingerprint", "doc_id", "size"
        )
        representatives = self._sets.selectExpr(
            "fingerprint", "doc_id AS representative"
        )
        return salted_join(rows, representatives, ["fingerprint"], ["doc_id"]).drop(
            "fingerprint"
        )

    def _chunks(self, predicate: str) -> str:
        total_size = f"sum(IF({predicate}, greatest(size, {_SHINGLES_PER_SET}), 0))"
        return f"ceil({total_size} / {self._chunk_sets * _SHINGLES_PER_SET})"

    def _verify(self, buckets: DataFrame, every_pair: bool = False) -> DataFrame:
        """Return ``hub, id, other_id`` for the edges in each bucket with an ``open`` endpoint.

        Unless ``every_pair`` is set, each tile emits only enough edges to preserve connectivity.
        """
        chunks = buckets.groupBy("hub").agg(
            F.expr(f"{self._chunks('open')} AS opened"),
            F.expr(f"{self._chunks('NOT open')} AS closed"),
            F.count("*").alias("members"),
        )
        chunks = chunks.filter("members > 1 AND opened > 0")
        set_hash = "xxhash64(set_id)"
        assignments = salted_join(buckets, chunks, ["hub"], ["set_id"]).selectExpr(
            "hub",
            "set_id",
            f"IF(open, pmod({set_hash}, opened), opened + pmod({set_hash}, closed)) AS chunk",
            "explode(sequence(0L, opened + IF(open, closed, 0) - 1)) AS other",
        )
        tiles = assignments.join(
            self._sets.drop("fingerprint", "prefix", "rarest"), "set_id"
        )
        tiles = tiles.selectExpr(
            "*", "least(chunk, other) low", "greatest(chunk, other) high"
        )
        threshold = self._threshold

        def verify_tile(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
            return _find_tile_edges(*key, tile, threshold, every_pair)

        schema = "hub long, id long, other_id long" + ", similarity double" * every_pair
        return tiles.groupBy("hub", "low", "high").applyInArrow(verify_tile, schema)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each connected component of :class:`JaccardJoin`.

    If several rows share that id, keep the one whose text sorts first. Drop rows with a null id.
    """
    join = JaccardJoin(docs, shingle_words, threshold)
    id_counts = (
        join.components()
        .groupBy("doc_id", F.expr("doc_id = component_id AS leads"))
        .count()
    )
    duplicates, count = stage_with_count(id_counts.filter("NOT leads OR count > 1"))
    join.discard()
    rows = docs.select(F.struct("*").alias("row"), "doc_id").filter(
        "doc_id IS NOT NULL"
    )
    unique_rows = rows.join(
        broadcast_if_small(duplicates, count), "doc_id", "left_anti"
    )
    if duplicates.filter("leads").isEmpty():
        return unique_rows.select("row.*")
    tied_rows = rows.join(
        broadcast_if_small(duplicates.filter("leads"), count), "doc_id", "left_semi"
    )
    return unique_rows.union(
        first_per_group(tied_rows, ["doc_id"], ["row.text"])
    ).select("row.*")


def _profiles(docs: DataFrame, shingle_words: int, threshold: Fraction) -> DataFrame:
    """Compute each row's set ``size``, plus all its shared shingles if its prefix contains any."""
    corpus = BlockedCorpus.of_identified(docs)

    def count_shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = shingle_sets(block.words, block.offsets, shingle_words)
        return hashes, np.ones(len(hashes))

    profiles = corpus.map(
        partial(_build_block_profiles, shingle_words, threshold),
        "doc_id long, size long, rarest long, prefix_size long, prefix array<long>, shared binary",
        *corpus.count(count_shingles, "holders"),
    )
    # A set with a unique shingle has no exact duplicate, so give it a unique fingerprint.
    fingerprint = "IF(rarest > 1, md5(shared), string(monotonically_increasing_id()))"
    profiles = stage(profiles.withColumn("fingerprint", F.expr(fingerprint)))
    corpus.discard()
    return profiles


def _build_block_profiles(
    shingle_words: int, threshold: Fraction, block: Block, holders_of: Lookup
) -> pa.Table:
    hashes, offsets = shingle_sets(block.words, block.offsets, shingle_words)
    doc_freqs = holders_of(hashes)
    rows = get_row_indices(offsets)
    sizes = np.diff(offsets)
    shared_sizes = np.diff(lengths_to_offsets(doc_freqs > 1)[offsets])
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_sizes = np.maximum(shared_sizes - min_overlap + 1, 0)

    shared_idx = np.flatnonzero((doc_freqs > 1) & (prefix_sizes > 0)[rows])
    shared_idx = shared_idx[
        np.lexsort((hashes[shared_idx], doc_freqs[shared_idx], rows[shared_idx]))
    ]
    shared_offsets = lengths_to_offsets(shared_sizes * (prefix_sizes > 0))
    prefix_idx = shared_idx[
        get_positions_in_row(shared_offsets) < prefix_sizes[rows[shared_idx]]
    ]
    min_doc_freqs = np.ones_like(sizes)
    all_shared = (prefix_sizes > 0) & (shared_sizes == sizes)
    min_doc_freqs[all_shared] = doc_freqs[shared_idx[shared_offsets[:-1][all_shared]]]
    prefix_offsets = lengths_to_offsets(prefix_sizes).astype(np.int32)
    return pa.table(
        {
            "doc_id": block.documents.field("doc_id"),
            "size": sizes,
            "rarest": min_doc_freqs,
            "prefix_size": prefix_sizes,
            "prefix": pa.ListArray.from_arrays(
                prefix_offsets, hashes[prefix_idx].view(np.int64)
            ),
            "shared": to_binary(hashes[shared_idx], shared_offsets),
        }
    )


def _buckets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``hub, set_id, doc_id, size`` for the members of each hub's candidate groups.

    The hub is the set whose rarest shingle is most frequent, such as an unedited original.
    """
    groups = stage(
        sets.groupBy("group_id", "size", "prefix").agg(
            F.count("*").alias("members"), F.expr("max(struct(rarest, set_id)) AS best")
        )
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    min_overlap = f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
    postings = groups.selectExpr(
        "group_id",
        "size",
        "members",
        "best",
        "posexplode(reverse(prefix)) AS (spare, shingle)",
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.sum("members").alias("holders"),
        F.min("size").alias("smallest"),
        F.expr("max(best).set_id AS hub"),
    )
    # Positional filter: if this is the first common shingle, the smallest candidate must be viable.
    min_candidate_size = f"greatest(smallest, {min_overlap})"
    positional_filter = f"({min_overlap} + spare) * {numerator + denominator} >= (size + {min_candidate_size}) * {numerator}"
    entries = salted_join(
        postings, shingle_stats.filter("holders > 1"), ["shingle"], ["group_id"]
    )
    hubs = (
        entries.filter(f"{positional_filter} OR best.set_id = hub")
        .select("group_id", "hub")
        .distinct()
    )
    members = sets.select("group_id", "set_id", "doc_id", "size")
    buckets = stage(
        salted_join(members, hubs, ["group_id"], ["set_id"]).drop("group_id")
    )
    discard(groups)
    return buckets


def _find_tile_edges(
    hub: pa.Scalar,
    low: pa.Scalar,
    high: pa.Scalar,
    tile: pa.Table,
    threshold: Fraction,
    every_pair: bool,
) -> pa.Table:
    if low == high:
        left = right = SetChunk(tile)
        similarity = np.triu(similarities(left, right, threshold))
    else:
        left, right = (
            SetChunk(tile.filter(pc.equal(tile["chunk"], chunk)))
            for chunk in (low, high)
        )
        similarity = similarities(left, right, threshold)
    rows, columns = np.nonzero(similarity)
    endpoints = left.doc_ids[rows], right.doc_ids[columns]
    if every_pair:
        edges = [
            np.minimum(*endpoints),
            np.maximum(*endpoints),
            similarity[rows, columns],
        ]
    else:
        edges = find_spanning_edges(*endpoints)
    edge_columns = dict(zip(("id", "other_id", "similarity"), edges))
    return pa.table({"hub": pa.repeat(hub, len(edges[0])), **edge_columns})
