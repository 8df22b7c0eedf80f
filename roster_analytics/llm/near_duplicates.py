"""Near-duplicate detection using an inverted index on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives are indexed by their signature's coordinate-value keys. A pair that collides in
   T keys must share a key outside either document's T - 1 most frequent ones, so prefix filtering
   skips those long posting lists and merges only the rest (Sarawagi and Kirpal, 2004; Li, Lu and
   Lu, 2008). Boilerplate shared by many documents therefore generates no candidates on its own.
3. Prefix posting lists with the same minimum document id form a candidate group (the `crowd`
   column). A task merges a group's lists, counts collisions, verifies pairs against their full
   shingle sets and returns a spanning forest rather than all pairs.
4. A group too large for one task is hash-partitioned into overlapping blocks, which connects large
   duplicate clusters in linear time. Documents left outside the group's largest component are then
   compared against all of its blocks, so no link is lost.

A tile is the unit of comparison within a task: a single block or a pair of blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roster_analytics.functions.numbers import ceil_divide
from roster_analytics.llm import minhash
from roster_analytics.llm.batches import apply_text_kernel, lengths_to_offsets
from roster_analytics.operators.components import connected_components
from roster_analytics.operators.joins import null_safe_join
from roster_analytics.session import get_shuffle_partitions
from roster_analytics.sources.scratch import materialize

# Added to each document's shingle count, so the block weight also bounds documents per block.
_BASE_WEIGHT = 256


def near_duplicate_components(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    coordinates: int = 64,
    miss_rate: float = 1e-7,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns one row per input row with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Documents are linked when the Jaccard similarity of their shingle sets (see
    `minhash.build_shingle_sets`) is at least `similarity`. The false negative rate is at most
    `miss_rate` for a pair exactly at the threshold, and far lower for more similar pairs.
    `component_id` is the smallest id in the component, and that document is marked `kept`. A task
    holds about twice `block_shingles` shingles.

    A text that is null or has no words has no shingles and no links. Rows that share an id are
    treated as one document with the links of all its texts. A row with a null id has no component
    and is kept.
    """
    min_collisions = minhash.required_collisions(similarity, coordinates, miss_rate)
    if not min_collisions or coordinates > 1 << minhash.COORDINATE_BITS:
        raise ValueError(
            f"{coordinates} coordinates don't suit a similarity of {similarity}"
        )
    matcher = _Matcher(
        Fraction(str(similarity)), shingle_words, coordinates, min_collisions
    )
    texts = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    )

    sketches = materialize(_compute_sketches(texts, matcher), "sketches")
    representatives = materialize(_select_representatives(sketches), "representatives")
    members = _build_candidate_groups(
        _build_prefix_postings(representatives, min_collisions), block_shingles
    )
    representative_ids = representatives.select(
        "fingerprint", F.col("doc_id").alias("node")
    )
    known_links = _link_shared_ids(sketches, representative_ids)
    components = _compute_components(
        members, texts, known_links, matcher, block_shingles
    )

    fingerprint_components = representative_ids.join(components, "node", "left")
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")
    )
    return null_safe_join(
        sketches, fingerprint_components, ["fingerprint"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings
) -> DataFrame:
    """Return the rows that `near_duplicate_components` marks `kept`, with all their columns.

    Rows with the same id and text are deduplicated.
    """
    components = near_duplicate_components(documents, doc_id, text, **settings)
    id_counts = components.groupBy(F.col("doc_id").alias(doc_id), "kept").count()
    flagged_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)), "doubtful"
    )
    unique_rows = null_safe_join(
        documents, flagged_ids.select(doc_id), [doc_id], "left_anti"
    )
    # Only rows with a repeated id need their texts compared.
    if (repeated_ids := flagged_ids.filter("kept")).isEmpty():
        return unique_rows
    repeated_rows = null_safe_join(
        documents, repeated_ids.select(doc_id), [doc_id], "left_semi"
    )
    return unique_rows.unionByName(repeated_rows.dropDuplicates([doc_id, text]))


@dataclass(frozen=True)
class _Matcher:
    """Matching parameters, plus the sketching and linking steps that run on executors."""

    similarity: Fraction
    shingle_words: int
    coordinates: int
    collisions: int

    def sketch(self, texts: pa.Array) -> pa.Array:
        shingle_sets = minhash.build_shingle_sets(texts, self.shingle_words)
        keys = minhash.compute_signatures(shingle_sets, self.coordinates).ravel()
        columns = [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
            pa.ListArray.from_arrays(
                np.arange(len(shingle_sets) + 1) * self.coordinates, keys
            ),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "signature"]
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest over the components connected by the tile's documents."""
        links = np.array(list(self._merge_lists(tile)), np.int64).reshape(-1, 2)
        return pa.table({"node": links[:, 0], "other": links[:, 1]})

    def _merge_lists(self, tile: pa.Table) -> Iterator[tuple[int, int]]:
        shingle_sets = minhash.build_shingle_sets(
            tile["text"].combine_chunks(), self.shingle_words
        )
        signatures = minhash.compute_signatures(shingle_sets, self.coordinates)
        verifier = _JaccardVerifier(shingle_sets, self.similarity)
        component_ids = tile["component"].to_numpy().copy()
        keys = tile["keys"].combine_chunks()
        distinct_keys, key_indices = np.unique(keys.flatten(), return_inverse=True)
        posting_lists = np.zeros((len(distinct_keys), len(shingle_sets)), bool)
        posting_lists[key_indices, pc.list_parent_indices(keys)] = True

        for row in range(1, len(shingle_sets)):
            shares_key = posting_lists[posting_lists[:, row], :row].any(axis=0)
            candidates = np.flatnonzero(
                shares_key & (component_ids[:row] != component_ids[row])
            )
            # Keys skipped by prefix filtering are checked only for candidates found by the merge.
            collisions = (signatures[candidates] == signatures[row]).sum(axis=1)
            matches = verifier.similar(row, candidates[collisions >= self.collisions])
            if len(matched_components := np.unique(component_ids[matches])):
                yield from ((component_ids[row], other) for other in matched_components)
                component_ids[np.isin(component_ids, matched_components)] = (
                    component_ids[row]
                )


class _JaccardVerifier:
    """Verifies candidate pairs within a tile using exact Jaccard similarity."""

    def __init__(self, shingle_sets: list[np.ndarray], similarity: Fraction):
        self._similarity = similarity.limit_denominator()
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        distinct_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        self._sets = np.split(shingle_ids, lengths_to_offsets(self._sizes)[1:-1])
        self._marked = np.zeros(len(distinct_shingles), bool)

    def similar(self, row: int, candidates: np.ndarray) -> np.ndarray:
        max_overlap = np.minimum(self._sizes[candidates], self._sizes[row])
        candidates = candidates[self._enough(max_overlap, row, candidates)]
        if not len(candidates):
            return candidates
        self._marked[self._sets[row]] = True
        is_shared = self._marked[
            np.concatenate([self._sets[other] for other in candidates])
        ]
        self._marked[self._sets[row]] = False
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[self._enough(overlap, row, candidates)]

    def _enough(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_size = self._sizes[row] + self._sizes[candidates] - overlap
        return (
            overlap * self._similarity.denominator
            >= union_size * self._similarity.numerator
        )


def _compute_sketches(texts: DataFrame, matcher: _Matcher) -> DataFrame:
    return_type = (
        "struct<n_shingles: long, fingerprint: binary, signature: array<long>>"
    )
    sketch = apply_text_kernel("text", lambda: matcher.sketch, return_type)
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _select_representatives(sketches: DataFrame) -> DataFrame:
    return (
        sketches.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy(
            "fingerprint",
            (F.col("n_shingles") + _BASE_WEIGHT).alias("weight"),
            "signature",
        )
        .agg(F.min("doc_id").alias("doc_id"))
    )


def _link_shared_ids(sketches: DataFrame, representative_ids: DataFrame) -> DataFrame:
    """Link each id that has multiple distinct texts to the representative of each text."""
    content_hash = F.xxhash64("fingerprint")
    has_multiple_texts = (F.min(content_hash) != F.max(content_hash)).alias("several")
    shared_ids = materialize(
        sketches.groupBy("doc_id").agg(has_multiple_texts).filter("several"),
        "shared-ids",
    )
    fingerprints = sketches.join(shared_ids, "doc_id", "left_semi").select(
        "doc_id", "fingerprint"
    )
    return (
        fingerprints.distinct()
        .join(representative_ids, "fingerprint")
        .drop("fingerprint")
        .toDF("node", "other")
    )


def _build_prefix_postings(
    representatives: DataFrame, min_collisions: int
) -> DataFrame:
    """Index each document by its shared keys, skipping the `min_collisions - 1` most frequent."""
    postings = representatives.select("doc_id", F.explode("signature").alias("key"))
    shared_keys = postings.groupBy("key").count().filter(F.col("count") > 1)
    keys_by_frequency = F.sort_array(F.collect_set(F.struct("count", "key")))["key"]
    prefix = F.slice("keys", 1, F.size("keys") - min_collisions + 1)
    return (
        null_safe_join(postings, shared_keys, ["key"])
        .groupBy("doc_id")
        .agg(keys_by_frequency.alias("keys"))
        .filter(F.size("keys") >= min_collisions)
        .join(representatives.select("doc_id", "weight"), "doc_id")
        .select("doc_id", "weight", F.explode(prefix).alias("key"))
    )


def _build_candidate_groups(postings: DataFrame, block_weight: int) -> DataFrame:
    """Return each candidate group's documents with their posting `keys` and its block count."""
    postings = materialize(postings, "postings")
    key_stats = postings.groupBy("key").agg(
        F.min("doc_id").alias("crowd"), F.count("*").alias("size")
    )
    members = (
        null_safe_join(postings, key_stats.filter(F.col("size") > 1), ["key"])
        .groupBy("crowd", "doc_id")
        .agg(F.max("weight").alias("weight"), F.collect_set("key").alias("keys"))
    )
    members = materialize(members, "crowds")
    block_counts = members.groupBy("crowd").agg(
        ceil_divide(F.sum("weight"), block_weight).alias("blocks")
    )
    return null_safe_join(members, block_counts, ["crowd"])


def _compute_components(
    members: DataFrame,
    texts: DataFrame,
    links: DataFrame,
    matcher: _Matcher,
    block_weight: int,
) -> DataFrame:
    # Materialized ids have a known size, so the full set of texts is shuffled only if the ids are
    # too large to broadcast.
    candidate_ids = materialize(members.select("doc_id").distinct(), "crowd-ids")
    candidate_texts = texts.join(candidate_ids, "doc_id", "left_semi").distinct()
    texts = materialize(
        candidate_texts.filter(F.col("text").rlike(r"\S")), "crowd-texts"
    )
    links = links.union(
        _find_links_in_tiles(_assign_overlapping_blocks(members), texts, matcher)
    )
    components = connected_components(links)
    remaining_tiles = materialize(
        _find_remaining_tiles(members, components, block_weight), "tiles"
    )
    if remaining_tiles.isEmpty():
        return components
    links = components.toDF("node", "other").union(
        _find_links_in_tiles(remaining_tiles, texts, matcher)
    )
    return connected_components(links)


def _find_links_in_tiles(
    tiles: DataFrame, texts: DataFrame, matcher: _Matcher
) -> DataFrame:
    return (
        tiles.join(texts, "doc_id")
        .select("crowd", F.explode("tiles").alias("tile"), "component", "keys", "text")
        .repartition(get_shuffle_partitions(texts.sparkSession), "crowd", "tile")
        .groupBy("crowd", "tile")
        .applyInArrow(lambda tile: matcher.link(tile), "node long, other long")
    )


def _assign_block(num_blocks: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "crowd", F.lit(salt)), num_blocks)


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Hash each document into up to two of its group's blocks. Most groups have a single block."""
    tiles = F.array_distinct(
        F.array(_assign_block(F.col("blocks"), 0), _assign_block(F.col("blocks"), 1))
    )
    return members.withColumns({"tiles": tiles, "component": F.col("doc_id")})


def _find_remaining_tiles(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Assign documents in multi-block groups to the block pairs that still need comparing.

    Pairs with both blocks in the group's largest component are skipped.
    """
    members = (
        members.filter(F.col("blocks") > 1)
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    layouts = (
        members.groupBy("crowd", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("crowd")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            ceil_divide(F.max("weight"), block_weight).alias("inner"),
            ceil_divide(F.sum("weight") - F.max("weight"), block_weight).alias("outer"),
        )
        .filter(F.col("outer") > 0)
    )
    in_main = F.col("component") == F.col("main")
    num_inner = F.col("inner")
    num_outer = F.col("outer")
    block = F.when(in_main, num_outer + _assign_block(num_inner, 2)).otherwise(
        _assign_block(num_outer, 2)
    )
    paired_blocks = F.sequence(
        F.lit(0).cast("long"),
        F.when(in_main, num_outer).otherwise(num_outer + num_inner) - 1,
    )
    tiles = F.transform(
        paired_blocks, lambda other: F.sort_array(F.array(block, other))
    )
    return null_safe_join(members, layouts, ["crowd"]).select(
        "crowd", "doc_id", "component", "keys", tiles.alias("tiles")
    )
