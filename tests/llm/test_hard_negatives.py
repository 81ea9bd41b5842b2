import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from tallyworks.definitions import sql_definition
from tallyworks.llm import queries
from tallyworks.llm.bit_codes import (
    encode,
    estimate_inner_products,
    quantize_queries,
    rotate,
)
from tallyworks.llm.hard_negatives import Block, mine_hard_negatives
from tests.llm.samples import documents
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted,
    run_sql,
    inject_task_failures,
)

SCHEMA = "vec_id long, label int, embedding array<double>"


def reference_triplets(rows, anchor_stride=50):
    """Compute the expected triplets by brute force, scoring every anchor against every valid row."""
    valid_rows = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in valid_rows if vec_id % anchor_stride == 0):
        anchor_label, query = valid_rows[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, (_, vector) in valid_rows.items()
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        for positive in [
            vec_id for vec_id in ranked_ids if valid_rows[vec_id][0] == anchor_label
        ][:5]:
            pos_score = scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if valid_rows[vec_id][0] != anchor_label
                and 50 * pos_score <= 100 * scores[vec_id] <= 95 * pos_score
            ]
            triplets += [
                (anchor, positive, rank, negative, pos_score, scores[negative])
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return sorted(triplets)


def make_clustered_embeddings(num_rows, dim, num_labels, seed=0, spread=0.6):
    rng = np.random.default_rng(seed)
    cluster_ids = rng.integers(num_labels, size=num_rows)
    vectors = (
        rng.normal(size=(num_labels, dim))[cluster_ids]
        + spread * rng.normal(size=(num_rows, dim))
    ) / math.sqrt(dim)
    noisy_labels = np.where(
        rng.random(num_rows) < 0.2, rng.integers(num_labels, size=num_rows), cluster_ids
    )
    return list(zip(range(num_rows), noisy_labels.tolist(), vectors.tolist()))


def run_mining(spark, rows, anchor_stride=50, **options):
    embeddings_df = documents(spark, *rows, columns=SCHEMA)
    return collect_sorted(
        mine_hard_negatives(
            embeddings_df, col("vec_id") % anchor_stride == 0, **options
        )
    )


@pytest.mark.parametrize("width", [1, 64, 100])
def test_rotation_preserves_inner_products(width):
    vectors = np.random.default_rng(0).integers(-99, 99, (20, width))
    assert np.allclose(rotate(vectors) @ rotate(vectors).T, vectors @ vectors.T)


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 3, 64, 130]), st.sampled_from([1, 300, 10**8]))
def test_exact_scores_are_within_error_bounds(data, dim, max_abs):
    vectors = data.draw(
        arrays(np.int64, (6, dim), elements=st.integers(-max_abs, max_abs))
    )
    for query, quantized_query in zip(vectors, quantize_queries(vectors)):
        estimate, error_bound = estimate_inner_products(
            quantized_query, encode(vectors)
        )
        assert (np.abs(vectors @ query - estimate) <= error_bound).all()


def test_error_bounds_prune_most_rows_from_other_clusters():
    vectors = np.floor(
        256
        * np.array(
            [row[2] for row in make_clustered_embeddings(20_000, 128, 40, spread=0.3)]
        )
    ).astype(np.int32)
    block = Block(np.arange(len(vectors)), vectors, encode(vectors))
    scores = vectors @ vectors[0]
    low, high = scores[0] // 2, scores[0] * 95 // 100
    ids, _ = block.scored_survivors(
        vectors[0], quantize_queries(vectors[:1])[0], np.array([[low, high]]), 3
    )
    assert len(ids) < len(vectors) / 10
    assert set(np.argsort(-np.where(scores <= high, scores, 0))[:3]) <= set(ids)


def test_error_bounds_prune_most_rows_in_unclustered_data():
    vectors = np.floor(32 * np.random.default_rng(0).normal(size=(10_000, 64))).astype(
        np.int32
    )
    block = Block(np.arange(len(vectors)), vectors, encode(vectors))
    for query, quantized_query in zip(vectors, quantize_queries(vectors[:20])):
        scores = vectors @ query
        bands = np.array(
            [
                (pos_score // 2, pos_score * 95 // 100)
                for pos_score in np.sort(scores[-1000:])[-5:]
            ]
        )
        ids, exact_scores = block.scored_survivors(query, quantized_query, bands, 3)
        assert (
            len(set(ids)) == len(ids) < len(vectors) / 10
            and (exact_scores == scores[ids]).all()
        )
        for _, high in bands:
            third_best = np.sort(scores[scores <= high])[-3]
            assert set(
                np.flatnonzero((scores >= third_best) & (scores <= high))
            ) <= set(ids)


@pytest.mark.parametrize("width", [64, 200])
def test_error_bounds_are_valid_and_tight_for_dense_and_parallel_vectors(width):
    vectors = np.random.default_rng(width).integers(-99, 99, (500, width))
    vectors = np.vstack([vectors, -vectors, 7 * vectors])
    codes = encode(vectors)
    assert np.allclose(np.square(codes.alignment).sum(axis=0) + codes.residual**2, 1)
    for query, quantized_query in zip(vectors, quantize_queries(vectors[:100])):
        estimate, error_bound = estimate_inner_products(quantized_query, codes)
        assert (np.abs(vectors @ query - estimate) <= error_bound).all()
        assert (error_bound < 0.2 * np.linalg.norm(query) * codes.norm).all()


def test_multiword_bit_codes_round_trip(spark):
    rows = make_clustered_embeddings(400, 150, 3)
    assert run_mining(spark, rows) == reference_triplets(rows) != []


def test_sample_results_match_brute_force(spark, sample_dir):
    table = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "label", "embedding"]
    )
    expected = reference_triplets([tuple(row.values()) for row in table.to_pylist()])
    result_df = queries.hard_negatives(spark, sample_dir)
    assert expected and collect_sorted(result_df) == expected
    assert_same_rows(result_df, run_sql(sql_definition("hard_negatives"), sample_dir))
    assert not any(
        join in get_executed_plan(result_df) for join in ("Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("block_values", [24 * 100, 1 << 20])
def test_results_are_independent_of_block_size(many_partitions, block_values):
    rows = make_clustered_embeddings(
        1500 if block_values < 1 << 20 else 6000, 24, 4, spread=0.4
    )
    anchor_stride = len(rows) // 150
    assert run_mining(
        many_partitions, rows, anchor_stride, block_values=block_values
    ) == reference_triplets(rows, anchor_stride)


def test_score_band_is_inclusive_and_ties_break_by_smallest_id(spark):
    values = {
        0: (0, 1),
        1: (0, 100),
        2: (1, 96),
        3: (1, 95),
        5: (2, 50),
        4: (1, 50),
        6: (1, 50),
        7: (1, 49),
    }
    rows = [(vec_id, label, [value / 256]) for vec_id, (label, value) in values.items()]
    assert run_mining(spark, rows) == [
        (0, 1, 1, 3, 100, 95),
        (0, 1, 2, 4, 100, 50),
        (0, 1, 3, 5, 100, 50),
    ]


def test_handles_skewed_vectors_and_labels(spark):
    rows = make_clustered_embeddings(3000, 8, 3)
    rows = [
        (vec_id, label, vector if vec_id % 3 else rows[0][2])
        for vec_id, label, vector in rows
    ]
    assert run_mining(spark, rows) == reference_triplets(rows)


def test_invalid_rows_are_ignored_and_short_vectors_are_zero_padded(spark):
    valid_vector = [0.5, 0.25, 0.1]
    edge_case_vectors = [
        None,
        [0.5, None, 0.1],
        [math.nan, 1.0, 1.0],
        [math.inf, 0.0, 0.0],
        [],
        [0.0] * 3,
        [0.4],
        [-0.001] * 5,
    ]
    large_value_rows = [
        (-4, 0, [4e6, -3e6, 1e6]),
        (-6, 0, [3e6, 0.0, 0.0]),
        (-7, 1, [2e6, 0.0, 0.0]),
    ]
    rows = [
        *make_clustered_embeddings(60, 3, 3),
        (None, 1, valid_vector),
        (-2, None, valid_vector),
        *large_value_rows,
    ]
    rows += [(100 + 2 * i, i % 3, vector) for i, vector in enumerate(edge_case_vectors)]
    assert run_mining(
        spark, [*rows, (200, 0, [1e30, 0.0, 0.0])], 2
    ) == reference_triplets(rows, 2)


def test_deduplicates_by_id_and_tolerates_task_failures(spark):
    rows = make_clustered_embeddings(200, 6, 3)
    embeddings_df = inject_task_failures(
        documents(spark, *rows, *rows, (0, -1, [9.0] * 6), columns=SCHEMA)
    )
    assert collect_sorted(
        mine_hard_negatives(embeddings_df, col("vec_id") % 10 == 0)
    ) == reference_triplets(rows, 10)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 0, [1.0]), (2, 1, [0.7])],
        [(0, 0, [1.0]), (1, 0, [0.7])],
        [(0, 0, [1.0]), (1, 1, [0.7])],
    ],
    ids=["no rows", "no anchor", "no other label", "no positive"],
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert run_mining(spark, rows) == []
