"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Texts with identical shingles are deduplicated first. The rest are assigned to one bucket per signature
band and compared by ``tiles``. A bucket too large for one tile is never truncated. Its members are first
compared with its smallest-id document, which links a group of duplicates in linear time; those still
outside the bucket's largest cluster are then compared with all its members, in blocks. If there are many
of those, ``boilerplate`` first prunes the ones that overlap too little with other clusters.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyworks.llm.boilerplate import compute_shared_weights, prune_candidates
from tallyworks.llm.components import EDGE_SCHEMA, connected_components
from tallyworks.llm.corpus import (
    select_texts_with_id,
    prefilter_documents,
    row_key,
    staged,
    task_count,
)
from tallyworks.llm.probminhash import compute_signatures, weighted_shingles
from tallyworks.llm.tasks import lengths_to_offsets, slices_by_size
from tallyworks.llm.tiles import SimilarityConfig, screen_tiles, verify_tiles

# Approximate number of documents on each side of a tile. A long document counts once per 2,000 shingles.
TILE_DOCUMENTS = 500
SHINGLES_PER_DOCUMENT = 2000
# A target block only needs to be large enough to amortize the cost of replicating the probes to it.
MAX_TARGETS_PER_PROBE = 32
SKETCH_BATCH_BYTES = 1 << 18
# Approximate size of a text and its signature per unit of load.
BYTES_PER_LOAD_UNIT = 4096
SKETCH_SCHEMA = (
    "doc_id long, row_key long, content binary, load double, signature array<long>"
)
BUCKET_KEY = ["band", "key"]
TILE_COLUMNS = ["tile", "turn", "doc_id", "label", "probe", "target"]


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_documents: int = TILE_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its connected component of similar texts.

    Two texts are similar if the probability Jaccard similarity of their ``weighted_shingles`` reaches the
    threshold. Signatures only generate candidate pairs; every edge is verified on both full texts. A null text, or
    one without words, forms a singleton cluster. Rows with the same id count as one document, represented by
    the text with the smallest hash if their texts differ. Rows with a null id are dropped. Other columns are ignored
    regardless of name, and empty input returns no rows.
    """
    texts = select_texts_with_id(documents).withColumn("row_key", row_key("text"))
    row_sketches = texts.mapInArrow(
        partial(_compute_sketches, similarity=similarity), SKETCH_SCHEMA
    )
    sketches = staged(_first_row_per_key(row_sketches, "doc_id", "row_key"))
    unique_sketches = staged(
        _first_row_per_key(sketches.dropna(subset=["content"]), "content", "doc_id")
    )
    roots = _find_duplicate_components(
        unique_sketches, texts, similarity, tile_documents
    )
    clusters = unique_sketches.join(roots, col("doc_id") == col("node"), "left")
    lookup = staged(
        clusters.select("content", coalesce("root", "doc_id").alias("class_id"))
    )
    return sketches.join(lookup, "content", "left").select(
        "doc_id", coalesce("class_id", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per cluster from ``cluster_near_duplicates``: the one with the smallest id.

    Only rows with duplicate ids are sorted, to break the tie between them.
    """
    representatives = cluster_near_duplicates(documents, similarity).where(
        "doc_id = class_id"
    )
    id_counts = staged(
        documents.groupBy("doc_id").count().join(representatives, "doc_id", "semi")
    )
    rows = documents.select(
        "doc_id", row_key(coalesce("text", lit(""))), struct("*").alias("row")
    )
    unique_rows = rows.join(id_counts.where("count = 1"), "doc_id", "semi").select(
        "row.*"
    )
    duplicate_ids = id_counts.where("count > 1")
    if duplicate_ids.isEmpty():
        return unique_rows
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row_key"))
    duplicate_rows = prefilter_documents(rows, duplicate_ids).join(
        duplicate_ids, "doc_id", "semi"
    )
    return unique_rows.union(
        duplicate_rows.withColumn("copy", row_number).where("copy = 1").select("row.*")
    )


def _find_duplicate_components(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_documents: int,
) -> DataFrame:
    """Return the ``connected_components`` of the verified edges between the deduplicated ``sketches``."""
    members = _bucket_members(sketches).withColumn("label", col("doc_id"))
    is_oversized = col("bucket_load") > tile_documents
    oversized = members.where(is_oversized)
    oversized_bands = oversized.groupBy("doc_id").agg(
        collect_list("band").alias("crowded_bands")
    )
    signatures = sketches.select("doc_id", "row_key", "signature").join(
        oversized_bands, "doc_id", "left"
    )
    total_load = sketches.agg(F.sum("load")).first()[0] or 0
    num_partitions = task_count(
        sketches.sparkSession, int(total_load * BYTES_PER_LOAD_UNIT)
    )

    def partition_by_tile(rows: DataFrame) -> DataFrame:
        return rows.repartition(num_partitions, "tile").sortWithinPartitions(
            "tile", "doc_id"
        )

    def with_texts(rows: DataFrame) -> DataFrame:
        rows = staged(rows)
        return rows.join(prefilter_documents(texts, rows), ["doc_id", "row_key"])

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_signatures = partition_by_tile(tiles.join(signatures, "doc_id"))
        candidates = tile_signatures.mapInArrow(
            partial(screen_tiles, similarity=similarity), tile_signatures.schema
        )
        return partition_by_tile(with_texts(candidates)).mapInArrow(
            partial(verify_tiles, similarity=similarity), EDGE_SCHEMA
        )

    def prune_mixed_buckets(labelled: DataFrame) -> DataFrame:
        is_mixed = col("outside_load") > tile_documents
        mixed = labelled.where(is_mixed)
        if mixed.isEmpty():
            return labelled
        mixed_docs = (
            mixed.select("doc_id", "label")
            .distinct()
            .join(sketches.select("doc_id", "row_key"), "doc_id")
        )
        weights = compute_shared_weights(
            with_texts(mixed_docs), similarity.shingle_words
        )
        return labelled.where(~is_mixed).union(
            prune_candidates(mixed, BUCKET_KEY, weights, similarity.threshold)
        )

    def build_block_tiles(rows: DataFrame) -> DataFrame:
        tiles = _in_blocks(rows, tile_documents)
        return tiles.withColumn("turn", col("band") + similarity.bands).select(
            TILE_COLUMNS
        )

    all_pairs_columns = {
        "tile": xxhash64(*BUCKET_KEY),
        "turn": col("band"),
        "probe": lit(True),
        "target": lit(True),
    }
    bucket_tiles = (
        members.where(~is_oversized).withColumns(all_pairs_columns).select(TILE_COLUMNS)
    )
    if oversized.isEmpty():
        return connected_components(find_edges(bucket_tiles))
    roots = connected_components(
        find_edges(bucket_tiles.union(build_block_tiles(_group_by_pivot(oversized))))
    )
    missed_edges = staged(
        find_edges(
            build_block_tiles(
                prune_mixed_buckets(_with_labels_and_probes(oversized, roots))
            )
        )
    )
    return (
        roots
        if missed_edges.isEmpty()
        else connected_components(roots.union(missed_edges))
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    num_registers = similarity.bands * similarity.band_registers
    for batch in batches:
        # Filling a register costs about as much as 30 bytes of text, however short the text is.
        row_costs = pc.binary_length(batch["text"]).to_numpy() + 30 * num_registers
        for row_slice in slices_by_size(
            lengths_to_offsets(row_costs), SKETCH_BATCH_BYTES
        ):
            rows = batch[row_slice]
            bags = [
                weighted_shingles(text, similarity.shingle_words)
                for text in rows["text"].to_pylist()
            ]
            sizes = np.array([len(bag.shingles) for bag in bags])
            nonempty = [bag for bag, size in zip(bags, sizes) if size]
            keys = (
                similarity.band_keys(
                    compute_signatures(nonempty, num_registers)
                ).ravel()
                if nonempty
                else np.empty(0, np.int64)
            )
            content_hashes = [
                xxh3_128_digest(bag.shingles.tobytes() + bag.weights.tobytes())
                for bag in bags
            ]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "row_key": rows["row_key"],
                    "content": pa.array(content_hashes, mask=sizes == 0),
                    "load": np.maximum(sizes / SHINGLES_PER_DOCUMENT, 1),
                    "signature": pa.ListArray.from_arrays(
                        lengths_to_offsets((sizes > 0) * similarity.bands), keys
                    ),
                }
            )


def _first_row_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    return (
        rows.groupBy(key)
        .agg(min_by(struct("*"), order).alias("first"))
        .select("first.*")
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each non-singleton bucket, with the bucket's total load and smallest id (``pivot``)."""
    banded = sketches.select(
        "doc_id", "load", posexplode("signature").alias(*BUCKET_KEY)
    )
    buckets = banded.groupBy(BUCKET_KEY).agg(
        F.sum("load").alias("bucket_load"),
        F.min("doc_id").alias("pivot"),
        count("*").alias("members"),
    )
    return staged(
        banded.join(staged(buckets.where("members > 1").drop("members")), BUCKET_KEY)
    )


def _group_by_pivot(oversized: DataFrame) -> DataFrame:
    """Merge buckets that share a pivot into one bucket, with the pivot as its only probe."""
    pivot_members = oversized.select(
        lit(0).alias("band"), col("pivot").alias("key"), "doc_id", "label", "load"
    ).distinct()
    return pivot_members.withColumn("probe", col("doc_id") == col("key"))


def _with_labels_and_probes(oversized: DataFrame, roots: DataFrame) -> DataFrame:
    """Label members with their current cluster, and mark those outside their bucket's largest cluster as probes."""
    joined = oversized.join(roots, col("doc_id") == col("node"), "left")
    labelled = staged(
        joined.select(
            *BUCKET_KEY, "doc_id", "load", coalesce("root", "doc_id").alias("label")
        )
    )
    cluster_loads = labelled.groupBy(*BUCKET_KEY, "label").agg(
        F.sum("load").alias("load")
    )
    largest_clusters = cluster_loads.groupBy(BUCKET_KEY).agg(
        max_by("label", struct("load", "label")).alias("largest"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
    )
    return labelled.join(staged(largest_clusters), BUCKET_KEY).withColumn(
        "probe", col("label") != col("largest")
    )


def _in_blocks(members: DataFrame, tile_documents: int) -> DataFrame:
    """Build tiles that pair each block of a bucket's probes with each block of all its members."""
    members = staged(members)
    probe_load = F.sum(when(col("probe"), col("load")))
    blocks = members.groupBy(BUCKET_KEY).agg(
        ceil(probe_load / tile_documents).alias("probe_blocks"),
        ceil(
            F.sum("load")
            / least(lit(tile_documents), MAX_TARGETS_PER_PROBE * probe_load)
        ).alias("target_blocks"),
    )
    sides = members.join(staged(blocks.dropna()), BUCKET_KEY).withColumn(
        "probe", explode(array_distinct(array(lit(False), "probe")))
    )
    is_probe = col("probe")
    block_counts = array("probe_blocks", "target_blocks")
    num_blocks, num_other_blocks = (
        block_counts[side.cast("int")] for side in (~is_probe, is_probe)
    )
    replicated = sides.withColumn(
        "other", explode(sequence(lit(0), num_other_blocks - 1))
    )
    block_id = pmod(xxhash64("doc_id"), num_blocks)
    block_pair = when(is_probe, array(block_id, "other")).otherwise(
        array("other", block_id)
    )
    return replicated.withColumns(
        {"tile": xxhash64(*BUCKET_KEY, block_pair), "target": ~is_probe}
    )
