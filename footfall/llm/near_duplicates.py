"""Cluster near-duplicate documents with MinHash LSH.

Texts with identical shingle sets are deduplicated first. The rest are bucketed by MinHash band,
and buckets are processed in tiles of bounded size. Within a tile, signatures prune most pairs; the
remaining candidates are joined to their texts and compared exactly. Tasks emit only the edges that
merge two groups, never all matching pairs.

A bucket too large for one tile is first linked block by block, which is linear in its size and
merges most of a large near-duplicate group. Only the documents outside that group then have to be
compared with the whole bucket, so splitting a bucket does not reduce recall.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from footfall.llm.arrays import (
    concat_ranges,
    lengths_to_row_indices,
    row_sums,
    run_offsets,
)
from footfall.llm.batches import split_batches, iter_text_slices, rebatch_by_key
from footfall.llm.columns import document_key, join_lookup, index_range, text_or_empty
from footfall.llm.links import find_component_roots, with_components
from footfall.llm.minhash import MinHasher, SimilarityConfig
from footfall.operators.joins import join_salted
from footfall.operators.partitions import repartition_for_compute
from footfall.sources.scratch import materialize

# Target number of documents per block when splitting a bucket.
DOCUMENTS_PER_BLOCK = 128

# Shingles per unit of `load`, the weight a document contributes to its block's size.
_SHINGLES_PER_LOAD = 8192

_PAIRS_PER_BATCH = 32_768


def find_near_duplicate_groups(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block: int = DOCUMENTS_PER_BLOCK,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    `component_id` is the minimum ID in a connected component of near duplicates, and `kept` marks
    the rows with that ID. Texts that are null or have no words never match. Rows with a null ID
    never match either; they are kept and have a null component. Rows that share an ID are treated
    as one document, with the edges of all its texts.
    """
    return _cluster_documents(documents, MinHasher(config), block).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as kept, with all their columns.

    Rows with the same ID and text are deduplicated.
    """
    groups = _cluster_documents(documents, MinHasher(config), DOCUMENTS_PER_BLOCK)
    key_stats = groups.groupBy("key").agg(
        bool_and("kept").alias("kept"), count("*").alias("n")
    )
    duplicate_keys = materialize(key_stats.filter(~col("kept") | (col("n") > 1)))
    joined, lookup_col = join_lookup(documents, document_key(), duplicate_keys)
    deduplicated = joined.filter(col(lookup_col)["kept"]).dropDuplicates(
        ["doc_id", "text"]
    )
    return joined.filter(col(lookup_col).isNull()).union(deduplicated).drop(lookup_col)


def _cluster_documents(
    documents: DataFrame, hasher: MinHasher, block: int
) -> DataFrame:
    texts = documents.select(document_key().alias("key"), text_or_empty())
    sketches = materialize(_compute_sketches(texts, hasher)).withColumn(
        "doc_id", col("key.doc_id")
    )
    comparable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    by_set = comparable.groupBy("set_hash", "signature", "n_shingles")
    distinct_sets = materialize(
        by_set.agg(F.min("key").alias("key"), count("*").alias("copies"))
    )
    distinct_sets = distinct_sets.withColumn("node", col("key.doc_id"))

    join_key = struct("set_hash", xxhash64("signature")).alias("identity")
    representatives = distinct_sets.filter(col("copies") > 1).select(join_key, "node")
    keyed_docs = comparable.select(join_key, "doc_id")
    duplicate_edges = join_salted(
        keyed_docs, representatives, ["identity"], "inner", spread_by="doc_id"
    )
    roots = _find_components(
        distinct_sets,
        materialize(duplicate_edges.drop("identity")),
        texts,
        hasher,
        block,
    )
    return with_components(
        sketches.select("key", "doc_id", "n_shingles"), "doc_id", roots
    )


def _compute_sketches(texts: DataFrame, hasher: MinHasher) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = hasher.shingles(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": np.diff(offsets),
                    "set_hash": row_sums(shingles.view(np.int64), offsets),
                    "signature": list(map(bytes, hasher.signatures(shingles, offsets))),
                }
            )

    sketch_fields = StructType.fromDDL(
        "n_shingles long, set_hash long, signature binary"
    )
    return texts.mapInArrow(
        sketch_batches, StructType([texts.schema["key"], *sketch_fields])
    )


def _find_components(
    distinct_sets: DataFrame,
    duplicate_edges: DataFrame,
    texts: DataFrame,
    hasher: MinHasher,
    block: int,
) -> DataFrame:
    """Return the component roots of documents with identical or similar shingle sets."""
    members = materialize(_assign_lsh_buckets(distinct_sets, hasher, block))
    candidates = materialize(
        distinct_sets.join(members.select("node").distinct(), "node")
    )
    texts = materialize(texts.join(candidates, "key", "left_semi").distinct())
    signatures = candidates.select("node", "key", "signature")

    def compute_roots(tiles: DataFrame, known_edges: DataFrame) -> DataFrame:
        return find_component_roots(
            _link_tiles(tiles, signatures, texts, hasher).union(known_edges)
        )

    roots = compute_roots(_build_block_tiles(members), duplicate_edges)
    split_members = members.filter(col("blocks") > 1)
    if split_members.isEmpty():
        return roots
    grouped = split_members.join(roots, "node", "left").withColumn(
        "group", coalesce("root", "node")
    )
    return compute_roots(_build_unmatched_tiles(materialize(grouped), block), roots)


def _assign_lsh_buckets(
    distinct_sets: DataFrame, hasher: MinHasher, block: int
) -> DataFrame:
    """Return one row per set and shared band, with the bucket's block count and minimum node ID."""
    band_size = lit(hasher.band_hashes)
    bucket = xxhash64(
        "band", col("signature").substr(col("band") * band_size + 1, band_size)
    )
    load = ceil(col("n_shingles") / _SHINGLES_PER_LOAD)
    banded = distinct_sets.withColumn("band", explode(index_range(lit(hasher.bands))))
    entries = banded.select(bucket.alias("bucket"), "band", "node", load.alias("load"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("size"),
        ceil(F.sum("load") / block).alias("blocks"),
        F.min("node").alias("leader"),
    )
    shared_buckets = materialize(buckets.filter(col("size") > 1).drop("size"))
    return join_salted(entries, shared_buckets, ["bucket"], "inner", spread_by="node")


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a bucket's leader to all its blocks to connect them."""
    is_leader = col("node") == col("leader")
    block_ids = when(is_leader, index_range(col("blocks"))).otherwise(
        array(_block_id("blocks"))
    )
    assigned = members.withColumn("group", col("node")).withColumn(
        "block", explode(block_ids)
    )
    return _assign_to_tiles(
        assigned, xxhash64("bucket", "block"), asks=True, answers=True
    )


def _build_unmatched_tiles(members: DataFrame, block: int) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest group with the whole bucket."""
    groups = members.groupBy("bucket", "group").agg(F.sum("load").alias("load"))
    buckets = groups.groupBy("bucket").agg(
        max_by("group", "load").alias("largest"),
        ceil((F.sum("load") - F.max("load")) / (2 * block)).alias("stray_blocks"),
    )
    mixed_buckets = materialize(buckets.filter(col("stray_blocks") > 0))
    members = join_salted(members, mixed_buckets, ["bucket"], "inner", spread_by="node")
    unmatched = members.filter(col("group") != col("largest"))
    probes = unmatched.withColumn("other", explode(index_range(col("blocks"))))
    targets = members.withColumn("other", explode(index_range(col("stray_blocks"))))
    return _assign_to_tiles(
        probes,
        xxhash64("bucket", _block_id("stray_blocks"), "other"),
        asks=True,
        answers=False,
    ).union(
        _assign_to_tiles(
            targets,
            xxhash64("bucket", "other", _block_id("blocks")),
            asks=False,
            answers=True,
        )
    )


def _block_id(num_blocks_col: str) -> Column:
    return pmod(xxhash64("node", "bucket"), col(num_blocks_col))


def _assign_to_tiles(
    members: DataFrame, tile_id: Column, asks: bool, answers: bool
) -> DataFrame:
    """Assign members to tiles as probes (`asks`), targets (`answers`) or both.

    Within a tile, each probe is compared with the targets from other groups.
    """
    roles = lit(asks).alias("asks"), lit(answers).alias("answers")
    return members.select(tile_id.alias("tile"), "band", "node", "group", *roles)


def _link_tiles(
    tile_members: DataFrame, signatures: DataFrame, texts: DataFrame, hasher: MinHasher
) -> DataFrame:
    """Return just enough verified edges to connect the groups that match within the tiles."""

    def prune_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", 16 * DOCUMENTS_PER_BLOCK):
            yield tiles.take(np.unique(_find_candidate_pairs(tiles, hasher)))

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_key(batches, "tile", 2 * DOCUMENTS_PER_BLOCK):
            yield _verify_candidate_pairs(tiles, hasher)

    with_signatures = _partition_by_tile(
        tile_members.join(signatures, "node").drop("node")
    )
    candidates = _partition_by_tile(
        with_signatures.mapInArrow(prune_candidates, with_signatures.schema).join(
            texts, "key"
        )
    )
    edge_schema = tile_members.select("group", col("group").alias("other")).schema
    return candidates.mapInArrow(verify_candidates, edge_schema)


def _partition_by_tile(tile_members: DataFrame) -> DataFrame:
    return repartition_for_compute(tile_members, "tile").sortWithinPartitions(
        "tile", desc("asks")
    )


def _find_candidate_pairs(tiles: pa.RecordBatch, hasher: MinHasher) -> np.ndarray:
    """Return the row pairs that pass pruning, checking each only in its first shared band."""
    signatures = np.frombuffer(b"".join(tiles["signature"].to_pylist()), np.uint8)
    signatures = signatures.reshape(len(tiles), hasher.size)
    band_keys = hasher.band_keys(signatures)
    band_ids = tiles["band"].to_numpy()
    group_idx = tiles["group"].dictionary_encode().indices.to_numpy()
    is_probe, is_target = (
        tiles[role].to_numpy(zero_copy_only=False) for role in ("asks", "answers")
    )

    offsets = run_offsets(tiles["tile"].to_numpy())
    next_row = np.arange(len(tiles)) + 1
    pair_counts = is_probe * (np.repeat(offsets[1:], np.diff(offsets)) - next_row)
    left = lengths_to_row_indices(pair_counts)
    right = concat_ranges(next_row, pair_counts)
    pairs = np.column_stack([left, right])[
        is_target[right] & (group_idx[left] != group_idx[right])
    ]

    candidates = []
    for chunk in np.array_split(pairs, len(pairs) // _PAIRS_PER_BATCH + 1):
        first_shared = np.argmax(
            band_keys[chunk[:, 0]] == band_keys[chunk[:, 1]], axis=1
        )
        candidates.append(
            hasher.plausible(signatures, chunk[first_shared == band_ids[chunk[:, 0]]])
        )
    return np.concatenate(candidates)


def _verify_candidate_pairs(tiles: pa.RecordBatch, hasher: MinHasher) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    shingle_sets = []
    for row_slice in iter_text_slices(tiles["text"]):
        shingles, offsets = hasher.shingles(tiles["text"][row_slice])
        shingle_sets += np.split(shingles, offsets[1:-1])
    group_ids = tiles["group"].unique().sort()
    group_idx = pc.index_in(tiles["group"], group_ids).to_pylist()
    parent = list(range(len(group_ids)))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for left, right in _find_candidate_pairs(tiles, hasher).tolist():
        low, high = sorted((find_root(group_idx[left]), find_root(group_idx[right])))
        if low != high and hasher.alike(shingle_sets[left], shingle_sets[right]):
            parent[high] = low
    edges = pa.record_batch(
        {"group": group_ids, "other": group_ids.take(list(map(find_root, parent)))}
    )
    return edges.filter(pc.not_equal(edges["group"], edges["other"]))
