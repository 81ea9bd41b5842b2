import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyworks.llm import queries
from tallyworks.llm.components import EDGE_SCHEMA, connected_components
from tallyworks.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallyworks.llm.probminhash import (
    ShingleBag,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
    weighted_shingles,
)
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import frame, collect_sorted, inject_task_failures


def plain_weights(text: str | None) -> dict[tuple, float]:
    words = (text or "").lower().encode().split()
    shingles = Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )
    return {shingle: 1 + math.log(count) for shingle, count in shingles.items()}


def reference_similarity(left: dict, right: dict) -> float:
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in left | right])
        for weights in (left, right)
    )
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


def reference_components(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for edge in edges:
        min_root, max_root = sorted(roots[node] for node in edge)
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def reference_clusters(texts: list[str | None]) -> list[tuple[int, int]]:
    weights = list(map(plain_weights, texts))
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, shingles in enumerate(weights):
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, doc_ids_by_shingle.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if weights[a] == weights[b]
        or reference_similarity(weights[a], weights[b]) > 0.79999
    ]
    return list(reference_components(range(len(texts)), edges).items())


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_similarity_matches_reference_and_respects_upper_bound():
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abC", k=rng.randrange(1, 500))) for _ in range(12)]
    bags = [weighted_shingles(text, 5) for text in texts]
    for text, bag in zip(texts, bags):
        expected = [
            reference_similarity(plain_weights(text), plain_weights(other))
            for other in texts
        ]
        assert [probability_jaccard(bag, other) for other in bags] == pytest.approx(
            expected
        )
        assert (
            similarity_upper_bounds(bag, bags) >= np.subtract(expected, 1e-12)
        ).all()


@pytest.mark.parametrize("size", [3, 40, 20_000])
def test_signature_match_rate_approximates_probability_jaccard(size):
    rng = np.random.default_rng(size)
    shingles = np.sort(rng.integers(0, 2**64, size, np.uint64))
    left, right = (ShingleBag(shingles, rng.dirichlet(np.ones(size))) for _ in range(2))
    signatures = compute_signatures([left, right], 4000)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        probability_jaccard(left, right), abs=0.03
    )
    assert (compute_signatures([right], 4000) == signatures[1]).all()


def test_connected_components_handles_long_chain_and_large_star_across_tasks(spark):
    chain = random.Random(0).sample(range(-150, 150), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 1500) for node in range(1000, 1300)),
        (7, 7),
        (2000, 2001),
        (2001, 2000),
    ]
    roots = reference_components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        frame(spark, EDGE_SCHEMA, *edges), links_per_task=150
    )
    assert collect_sorted(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize(("tile_documents", "broadcast_ids"), [(500, 10_000), (4, 0)])
def test_clusters_match_all_pairs_reference_with_large_buckets(
    spark, monkeypatch, tile_documents, broadcast_ids
):
    monkeypatch.setattr("tallyworks.llm.corpus.BROADCAST_IDS", broadcast_ids)
    original = random_text(1, 150)
    boilerplate = random_text(2, 120)
    chain = [random_text(3, 150)]
    for step in range(12):
        chain.append(apply_random_edits(chain[-1], 2, step))
    texts = [*chain, *EDGE_CASE_TEXTS * 2, *[original] * 10, original.upper()]
    texts += [apply_random_edits(original, 1 + seed % 5, seed) for seed in range(50)]
    texts += [
        f"{boilerplate} {random_text(seed, 12 + seed % 9)}" for seed in range(100, 130)
    ]
    random.Random(1).shuffle(texts)
    expected = reference_clusters(texts)
    assert 20 < len({root for _, root in expected}) < 60
    assert (
        collect_sorted(
            cluster_near_duplicates(corpus(spark, texts), tile_documents=tile_documents)
        )
        == expected
    )


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    words = random_text(1, 104).split()
    prefix = random_text(2, 20_000)
    texts = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    texts += [f"{prefix} {random_text(seed, 10_000)}" for seed in (3, 4)] + [
        apply_random_edits(prefix, 50, 0),
        prefix,
    ]
    clusters = collect_sorted(
        cluster_near_duplicates(inject_task_failures(corpus(spark, texts)))
    )
    assert [root for _, root in clusters] == [0, 0, 2, 3, 4, 5, 5]


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(1, 200)
    retained_rows = [(1, text), (3, None), (4, None)]
    docs_df = documents(
        spark,
        *retained_rows,
        (1, text),
        (2, apply_random_edits(text, 1, 0)),
        (None, "no id"),
        (5, "one"),
        (5, "other"),
    )
    result = collect_sorted(drop_near_duplicates(docs_df))
    assert result[:3] == collect_sorted(documents(spark, *retained_rows)) and [
        row[0] for row in result[3:]
    ] == [5]
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_near_duplicates_query_matches_reference_on_sample_corpus(
    spark, sample_dir, sample_documents
):
    doc_ids = [row["doc_id"] for row in sample_documents]
    clusters = reference_clusters([row["text"] for row in sample_documents])
    expected = [
        (doc_ids[index], doc_ids[root], index == root) for index, root in clusters
    ]
    assert collect_sorted(queries.near_duplicates(spark, sample_dir)) == expected
