from itertools import combinations

import pytest

from tallyworks.llm import near_duplicates
from tallyworks.llm.boilerplate import compute_shared_weights, prune_candidates
from tallyworks.llm.probminhash import probability_jaccard, weighted_shingles
from tests.llm.samples import corpus, random_text
from tests.support import frame, collect_sorted

BOILERPLATE = random_text(0, 204)


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the output row count of each ``_in_blocks`` call, which splits oversized buckets into tiles."""
    row_counts = []
    original_in_blocks = near_duplicates._in_blocks

    def spy_in_blocks(members, tile_documents):
        tiles_df = original_in_blocks(members, tile_documents)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_in_blocks", spy_in_blocks)
    return row_counts


def test_shingles_count_as_shared_only_across_labels(spark):
    rows = [
        (1, 1, "a b c d"),
        (2, 1, "a b"),
        (3, 3, "a c x y z"),
        (4, 4, "alone"),
        (5, 5, ""),
    ]
    weights_df = compute_shared_weights(
        frame(spark, "doc_id long, label long, text string", *rows), 1
    )
    assert dict(collect_sorted(weights_df)) == pytest.approx({1: 0.5, 2: 0.5, 3: 0.4})


def test_pruning_selects_cheaper_probe_set_per_bucket(spark):
    weights_df = frame(
        spark,
        "doc_id long, shared double",
        (1, 0.79),
        (2, 0.8),
        (3, 0.88),
        (4, 8 / 9),
        (5, 1.0),
    )
    rows = [("a", n, 1.0, n != 4) for n in range(5)] + [
        ("b", n, 1.0, n == 3) for n in (3, 4, 5)
    ]
    members_df = frame(
        spark, "key string, doc_id long, load double, probe boolean", *rows
    )
    assert collect_sorted(
        prune_candidates(members_df, ["key"], weights_df, 0.8), "key", "doc_id", "probe"
    ) == [
        *[("a", 2, False), ("a", 3, False), ("a", 4, True)],
        *[("b", 3, True), ("b", 4, False), ("b", 5, False)],
    ]


def test_dissimilar_texts_sharing_boilerplate_are_pruned_before_comparison(
    spark, compared
):
    texts = [f"{BOILERPLATE} {random_text(1 + n // 2, 80)} {n}" for n in range(200)]
    clusters_df = near_duplicates.cluster_near_duplicates(
        corpus(spark, texts), tile_documents=8
    )
    assert collect_sorted(clusters_df) == [(n, n - n % 2) for n in range(200)]
    # Only the few buckets whose probe documents fit in a single tile are still compared.
    assert compared[1] < len(texts) / 4 < compared[0]


def test_pruning_preserves_matches_caused_by_boilerplate(many_partitions, compared):
    # The last text is almost entirely boilerplate, so it matches texts with up to 45 non-boilerplate words.
    texts = [f"{BOILERPLATE} {random_text(1 + n, 70 - n % 40)}" for n in range(80)] + [
        f"{BOILERPLATE} {random_text(99, 5)}"
    ]
    shingles = [weighted_shingles(text, 5) for text in texts]
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(81), 2)
        if probability_jaccard(shingles[a], shingles[b]) > 0.8 - 1e-9
    ]
    assert len(similar_pairs) == 30 and {b for _, b in similar_pairs} == {80}
    matched_ids = {80, *(a for a, _ in similar_pairs)}
    clusters_df = near_duplicates.cluster_near_duplicates(
        corpus(many_partitions, texts), tile_documents=4
    )
    assert collect_sorted(clusters_df) == [
        (n, min(matched_ids) if n in matched_ids else n) for n in range(81)
    ]
    assert compared[1] < 25 * len(texts)
