"""Mine triplets for contrastive training: an anchor, a positive, and a hard negative that scores slightly lower.

Every vector is quantized to binary codes (see ``bit_codes``). Anchors are then compared with all rows in two
passes, first to find their positives and then the negatives for each positive. Each pass is split into tiles
that pair one block of anchors with one block of rows. A tile bounds each score using the codes, computes exact
scores only for rows that cannot be pruned, and emits its local top k. The result matches a brute-force search.

Blocks are hash-partitioned by id and bounded in size, so frequent labels or vectors do not cause skew, and
nothing is broadcast or collected. The total cost is O(anchors * rows).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tallyworks.llm.bit_codes import (
    LAYERS,
    BinaryCodes,
    QuantizedQuery,
    encode,
    estimate_inner_products,
    quantize_queries,
)
from tallyworks.llm.corpus import staged
from tallyworks.llm.tasks import text_bytes

NUM_POSITIVES = 5
NUM_NEGATIVES = 3
# Score range for negatives, in percent of the positive's score. Higher-scoring rows are often false negatives.
SCORE_BAND = (50, 95)
QUANTIZATION_SCALE = 256
# Target number of vector components per block of anchors or rows.
BLOCK_VALUES = 1 << 21
# Below this squared norm, every score fits in 64 bits.
MAX_SQUARED_NORM = 2.0**62
LOWEST, HIGHEST = -(2**63), 2**63 - 1
# Number of top-estimated rows scored first, per requested match, to set the pruning threshold for the rest.
INITIAL_CANDIDATES = 8
ENCODED_SCHEMA = (
    "vec_id long, label string, is_anchor boolean, vector array<int>,"
    " bits binary, norm double, alignment binary, residual double"
)
MATCH_SCHEMA = "anchor_id long, band int, vec_id long, score long"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = NUM_POSITIVES,
    negatives: int = NUM_NEGATIVES,
    band: tuple[int, int] = SCORE_BAND,
    scale: int = QUANTIZATION_SCALE,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return (anchor, positive, hard negative) triplets.

    ``embeddings`` must have ``vec_id``, ``label`` and ``embedding`` columns. The output columns are ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Components are multiplied by ``scale`` and floored, and a row's score is its inner product with the anchor.
    Rows are ranked by descending score, with ties broken by ascending id. An anchor's positives are the top-ranked
    other rows with the same label. Each positive is paired with the top rows that have a different label and score
    within ``band`` percent of its score, ranked from 1. A positive with no such negatives produces no triplets.

    A row is dropped if its id, label, vector or any component is null, if a component is not finite, or if its
    norm is too large for 64-bit scores. Shorter vectors, including empty ones, are zero-padded. Rows are
    deduplicated by id, keeping the greatest by label and vector. Other columns, regardless of name, are used only
    to evaluate ``is_anchor``. The result is empty if the input is empty or has no anchors.
    """
    if min(positives, negatives) < 1 or not 0 <= band[0] <= band[1] <= 100:
        raise ValueError(
            "positives and negatives must be at least 1, and band must rise within 0 to 100"
        )
    encoded_df, tiling = _encode_rows(
        _quantize_embeddings(embeddings, is_anchor, scale), block_values
    )
    anchors_df = encoded_df.where("is_anchor").selectExpr(
        "vec_id as anchor_id", "label as own_label", "vector as query"
    )

    unbounded_bands = array(
        struct(lit(LOWEST).alias("low"), lit(HIGHEST).alias("high"))
    )
    positives_df = _find_top_matches(
        anchors_df.withColumn("bands", unbounded_bands),
        encoded_df,
        tiling,
        positives,
        same_label=True,
    )
    pairs_df = staged(
        positives_df.selectExpr(
            "anchor_id",
            "rank - 1 as band",
            "vec_id as positive_id",
            "score positive_score",
        )
    )

    one_percent = col("positive_score").cast("decimal(21,2)") / 100
    low = ceil(one_percent * band[0]).cast("long")
    high = floor(one_percent * band[1]).cast("long")
    bounds = struct("band", low.alias("low"), high.alias("high"))
    bands_df = pairs_df.groupBy("anchor_id").agg(
        sort_array(collect_list(bounds)).alias("bands")
    )
    negatives_df = _find_top_matches(
        anchors_df.join(bands_df, "anchor_id"),
        encoded_df,
        tiling,
        negatives,
        same_label=False,
    )
    return negatives_df.join(pairs_df, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id as negative_id",
        "positive_score",
        "score as negative_score",
    )


class Tiling(NamedTuple):
    """The maximum vector dimension and the number of anchor blocks and row blocks."""

    width: int
    anchor_blocks: int
    row_blocks: int


class Block(NamedTuple):
    """The ids, integer vectors and binary codes of a block of rows."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: BinaryCodes

    def part(self, rows: slice) -> "Block":
        return Block(
            self.ids[rows],
            self.vectors[rows],
            BinaryCodes(*(column[..., rows] for column in self.codes)),
        )

    def scored_survivors(
        self,
        query: np.ndarray,
        quantized_query: QuantizedQuery,
        bands: np.ndarray,
        k: int,
        barred: slice = slice(0),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of all rows that could be in the top ``k`` of any (low, high) band."""
        estimates, error_bounds = estimate_inner_products(quantized_query, self.codes)
        upper_bounds = estimates + error_bounds
        is_candidate = (upper_bounds >= bands[:, 0].min()) & (
            estimates - error_bounds <= bands[:, 1].max()
        )
        is_candidate[barred] = False
        # The lowest band sets the pruning threshold, so rows scoring above that band cannot tighten it.
        initial = np.flatnonzero(is_candidate & (estimates <= bands[:, 1].min()))
        max_initial = INITIAL_CANDIDATES * k
        if len(initial) > max_initial:
            initial = initial[
                np.argpartition(estimates[initial], -max_initial)[-max_initial:]
            ]
        scores = self._scores(initial, query)
        threshold = min(_score_cutoff(scores, low, high, k) for low, high in bands)
        is_candidate[initial] = False
        remaining = np.flatnonzero(is_candidate & (upper_bounds >= threshold))
        return self.ids[np.append(initial, remaining)], np.append(
            scores, self._scores(remaining, query)
        )

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", self.vectors.take(indices, axis=0), query).astype(
            np.int64
        )


def _score_cutoff(scores: np.ndarray, low: int, high: int, k: int) -> int:
    """Return the ``k``-th highest score in the band, or ``low`` if the band has fewer than ``k`` scores."""
    band_scores = scores[(scores >= low) & (scores <= high)]
    return np.partition(band_scores, -k)[-k] if len(band_scores) >= k else low


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = transform("embedding", lambda component: component.cast("double") * scale)
    # This also rejects nulls and NaNs: a null component makes the sum null, and Spark orders NaN above all numbers.
    is_valid = (
        aggregate(scaled, lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2)
        < MAX_SQUARED_NORM
    )
    row = struct(
        "label",
        transform(scaled, lambda component: floor(component).cast("int")).alias(
            "vector"
        ),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    valid_df = embeddings.where(
        col("vec_id").isNotNull() & col("label").isNotNull() & is_valid
    )
    deduplicated_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(row).alias("row")
    )
    return deduplicated_df.selectExpr(
        "vec_id", "cast(row.label as string) as label", "row.is_anchor", "row.vector"
    )


def _encode_rows(df: DataFrame, block_values: int) -> tuple[DataFrame, Tiling]:
    """Return the staged rows with binary codes, and a tiling with bounded blocks and at least one tile per core."""
    df = staged(df)
    num_rows, num_anchors, max_dim = df.agg(
        count("*"), count_if("is_anchor"), F.max(size("vector"))
    ).first()
    width = max_dim or 1
    block_size = max(block_values // width, 1)
    anchor_blocks = math.ceil(num_anchors / block_size) or 1
    num_cores = df.sparkSession.sparkContext.defaultParallelism

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start : start + block_size]
            for batch in batches
            for start in range(0, len(batch), block_size)
        )
        for chunk in chunks:
            codes = _codes_to_columns(encode(_to_matrix(chunk["vector"], width)))
            yield pa.record_batch(dict(zip(chunk.column_names, chunk.columns)) | codes)

    tiling = Tiling(
        width,
        anchor_blocks,
        math.ceil(max(num_rows / block_size, num_cores / anchor_blocks)),
    )
    return staged(df.mapInArrow(encode_batches, ENCODED_SCHEMA)), tiling


def _codes_to_columns(codes: BinaryCodes) -> dict[str, pa.Array | np.ndarray]:
    def serialize_layers(layers: np.ndarray) -> pa.Array:
        return pa.array(
            map(bytes, np.ascontiguousarray(np.moveaxis(layers, -1, 0))), pa.binary()
        )

    return codes._asdict() | {
        "bits": serialize_layers(codes.bits),
        "alignment": serialize_layers(codes.alignment),
    }


def _codes_from_rows(rows: pa.Table) -> BinaryCodes:
    def deserialize_layers(column_name: str, dtype: type) -> np.ndarray:
        by_row = (
            text_bytes(rows[column_name])[0].view(dtype).reshape(len(rows), LAYERS, -1)
        )
        return np.ascontiguousarray(np.moveaxis(by_row, 0, -1))

    norm = rows["norm"].to_numpy()
    residual = rows["residual"].to_numpy()
    return BinaryCodes(
        deserialize_layers("bits", np.uint64),
        norm,
        deserialize_layers("alignment", np.float64)[:, 0],
        residual,
    )


def _find_top_matches(
    anchors_df: DataFrame,
    encoded_df: DataFrame,
    tiling: Tiling,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top ``k`` rows per anchor and score band, as ``MATCH_SCHEMA`` plus a ``rank`` column."""
    width, anchor_blocks, row_blocks = tiling

    def hash_to_block(key: str, num_blocks: int) -> Column:
        return pmod(xxhash64(key), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_tile(
        df: DataFrame, anchor_block: Column, row_block: Column
    ) -> GroupedData:
        blocked_df = df.select(
            "*", anchor_block.alias("anchor_block"), row_block.alias("row_block")
        )
        tile = (
            (col("anchor_block") * row_blocks + col("row_block"))
            .cast("int")
            .alias("tile")
        )
        return (
            blocked_df.select(*df.columns, tile)
            .repartitionById(anchor_blocks * row_blocks, "tile")
            .groupBy("tile")
        )

    tiles = group_by_tile(
        anchors_df,
        hash_to_block("anchor_id", anchor_blocks),
        explode_blocks(row_blocks),
    ).cogroup(
        group_by_tile(
            encoded_df.drop("is_anchor"),
            explode_blocks(anchor_blocks),
            hash_to_block("vec_id", row_blocks),
        )
    )
    matches_df = tiles.applyInArrow(
        lambda anchors, rows: _search_tile(anchors, rows, width, k, same_label),
        MATCH_SCHEMA,
    )
    rank_window = Window.partitionBy("anchor_id", "band").orderBy(
        desc("score"), "vec_id"
    )
    return matches_df.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, width: int, k: int, same_label: bool
) -> pa.Table:
    rows = rows.sort_by("label")
    labels = rows["label"].to_numpy()
    anchor_labels = anchors["own_label"].to_numpy()
    label_slices = map(
        slice,
        *(np.searchsorted(labels, anchor_labels, side) for side in ("left", "right"))
    )
    queries = _to_matrix(anchors["query"], width)
    vectors = _to_matrix(rows["vector"], width)
    if (
        np.linalg.norm(queries, axis=1).max(initial=0)
        * rows["norm"].to_numpy().max(initial=0)
        > 2**30
    ):
        queries = queries.astype(np.int64)

    matches = [np.empty((0, 4), np.int64)]
    if len(rows) and len(anchors):
        block = Block(rows["vec_id"].to_numpy(), vectors, _codes_from_rows(rows))
        anchor_records = anchors.select(["anchor_id", "bands"]).to_pylist()
        for anchor, query, quantized_query, label_slice in zip(
            anchor_records, queries, quantize_queries(queries), label_slices
        ):
            bands = np.array([(band["low"], band["high"]) for band in anchor["bands"]])
            if same_label:
                # Request one extra match because the anchor itself may be in the top k.
                ids, scores = block.part(label_slice).scored_survivors(
                    query, quantized_query, bands, k + 1
                )
            else:
                ids, scores = block.scored_survivors(
                    query, quantized_query, bands, k, barred=label_slice
                )
            matches.append(_top_k_per_band(anchor["anchor_id"], ids, scores, bands, k))
    anchor_ids, band_indices, ids, scores = np.concatenate(matches).T
    return pa.table(
        {
            "anchor_id": anchor_ids,
            "band": band_indices.astype(np.int32),
            "vec_id": ids,
            "score": scores,
        }
    )


def _top_k_per_band(
    anchor_id: int, ids: np.ndarray, scores: np.ndarray, bands: np.ndarray, k: int
) -> np.ndarray:
    """Return one anchor's top ``k`` matches per band, as a matrix with the columns of ``MATCH_SCHEMA``."""
    is_eligible = (scores >= bands[:, 0].min()) & (ids != anchor_id)
    ids, scores, matches = ids[is_eligible], scores[is_eligible], []
    for band_idx, (low, high) in enumerate(bands):
        candidates = np.flatnonzero(
            (scores >= _score_cutoff(scores, low, high, k)) & (scores <= high)
        )
        top_k = candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]
        matches += [
            (anchor_id, band_idx, *match)
            for match in zip(ids[top_k].tolist(), scores[top_k].tolist())
        ]
    return np.array(matches, np.int64).reshape(-1, 4)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int32)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
