import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyworks.llm import queries, tokenizing
from tallyworks.llm.pfor import pack_blocks, unpack_blocks
from tallyworks.llm.token_files import TokenFile, read_token_files, write_token_files
from tallyworks.llm.tokenizing import (
    Encoder,
    count_tokens,
    splits_on_spaces,
    tokenizer_path,
)
from tests.llm.samples import EDGE_CASE_TEXTS, corpus, documents, random_text
from tests.support import collect_sorted, inject_task_failures

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0᠎  　́aZΣà1!'",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "🎁",
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=6,
)


def reference_token_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name == PIECES:
        return SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts)
    encodings = Tokenizer.from_file(tokenizer_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_splitting_batching_and_cache_eviction_preserve_tokens(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 300)
    model = Path(tokenizer_path(name)).read_bytes()
    encoder = Encoder(model, ".json", 16)
    reference = Tokenizer.from_buffer(model)
    assert encoder.splits

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, database=None, max_examples=400)
    def assert_matches_reference(texts):
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, lengths = encoder.encode(pa.array(texts, pa.string()))
        assert (ids.tolist(), lengths.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
def test_text_without_spaces_is_split_without_changing_tokens(name, monkeypatch):
    model = Path(tokenizer_path(name)).read_bytes()
    encoder = Encoder(model, ".json", 1 << 16)
    reference = Tokenizer.from_buffer(model)
    max_piece_sizes = []
    encode_pieces = encoder.encode_pieces

    def spy_encode_pieces(pieces: list[str]) -> list[list[int]]:
        max_piece_sizes.append(max(len(piece.encode()) for piece in pieces))
        return encode_pieces(pieces)

    def assert_matches_reference(text: str) -> None:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )

    monkeypatch.setattr(encoder, "encode_pieces", spy_encode_pieces)
    for alphabet, separator in (
        ("abcXYZ", ","),
        ("0123456789", ";"),
        ("0123456789abcdef", ""),
        ("漢字のを", "。"),
        ("жзи", "/"),
    ):
        assert_matches_reference(
            random_text(0, 30_000, alphabet).replace(" ", separator)
        )
    assert max(max_piece_sizes) < 2 * tokenizing.LONG_PIECE_BYTES

    monkeypatch.setattr(tokenizing, "LONG_PIECE_BYTES", 1)
    pieces = st.sampled_from(
        [*EDGE_CASE_FRAGMENTS, *"ab7,=<|漢。Яの\u0338", "'re", "<|startoftext|>"]
    ) | st.text(max_size=2)
    settings(deadline=None, database=None, max_examples=500)(
        given(st.lists(pieces).map("".join))(assert_matches_reference)
    )()


def test_splitting_is_disabled_when_tokenization_crosses_spaces():
    config = json.loads(Path(tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8"))
    for override in (
        {"pre_tokenizer": None},
        {"pre_tokenizer": config["pre_tokenizer"] | {"add_prefix_space": True}},
        {"normalizer": {"type": "Strip", "strip_left": True, "strip_right": True}},
        {"added_tokens": [config["added_tokens"][0] | {"content": "two words"}]},
    ):
        assert not splits_on_spaces(config | override)


@pytest.mark.parametrize("name", [BYTE_LEVEL, PIECES])
def test_token_counts_match_reference_on_edge_case_long_and_duplicate_rows(spark, name):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 30_000)]),
        (20, "twice"),
        (20, "twice"),
    ]
    expected = zip(rows, reference_token_ids(name, [text for _, text in rows]))
    counts = count_tokens(
        documents(spark, *rows), tokenizer_path(name), batch_bytes=10_000
    )
    assert collect_sorted(counts) == [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in expected
    ]
    assert count_tokens(corpus(spark, []), tokenizer_path(name)).isEmpty()


@pytest.mark.parametrize("percentile", [0.01, 0.5, 0.97, 1])
def test_blocks_round_trip_at_every_bit_width(percentile):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 1 << bits, 128) for bits in range(33)] + [
        2 ** rng.integers(0, 33, 300) - 1
    ]
    values = np.concatenate(blocks).astype(np.uint32)
    assert (
        unpack_blocks(*pack_blocks(values, percentile))[: len(values)] == values
    ).all()


def test_outlier_is_patched_without_increasing_bit_width():
    values = np.arange(128, dtype=np.uint32) % 8 + 40_000
    values[5] = 40_000 + 1000
    words, offsets = pack_blocks(values)
    assert offsets.tolist() == [0, 2 + 12 + 1]
    assert (words[0], words[1], words[-1]) == (40_000, 3 + 256, 5 + 128 * (1000 >> 3))


def test_token_files_round_trip_in_order_despite_task_failures(spark, tmp_path):
    rows = [
        (-3, "first"),
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 20_000)]),
        (20, "a"),
        (20, "b"),
        (20, "b"),
    ]
    docs_df = inject_task_failures(
        documents(spark, *reversed(rows), (None, "left out"))
    )
    manifest = (
        write_token_files(docs_df, str(tmp_path), tokenizer_path(WORD_LEVEL), 7)
        .orderBy("file")
        .collect()
    )
    expected = [
        [*ids, 7] for ids in reference_token_ids(WORD_LEVEL, [text for _, text in rows])
    ]
    starts = accumulate(map(len, expected), initial=0)
    assert collect_sorted(read_token_files(spark, str(tmp_path))) == [
        (doc_id, start, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    assert len(manifest) > 1 and [row.file for row in manifest] == sorted(
        path.name for path in tmp_path.glob("*.pfor")
    )
    with pa.OSFile(str(tmp_path / manifest[0].file)) as stream:
        assert TokenFile(stream).tokens(1, 4).tolist() == sum(expected, [])[1:4]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs_df, str(tmp_path), tokenizer_path(WORD_LEVEL), 7)
    with pytest.raises(ValueError, match="whole token file"):
        TokenFile(pa.BufferReader((tmp_path / manifest[0].file).read_bytes()[:-1]))


def test_task_rolls_over_to_new_file_at_token_limit(spark, tmp_path):
    # Use the same doc_id so all three documents go to one task.
    docs_df = documents(spark, *[(1, "the " * 1_000_000)] * 3)
    manifest = write_token_files(
        docs_df, str(tmp_path), tokenizer_path(WORD_LEVEL), 1, tokens_per_file=1_500_000
    )
    assert collect_sorted(manifest, "number", "n_documents") == [(0, 2), (1, 1)]
    assert collect_sorted(read_token_files(spark, str(tmp_path)), "start") == [
        (0,),
        (1_000_001,),
        (2_000_002,),
    ]


def test_empty_corpus_exports_no_files(spark, tmp_path):
    assert queries.export_tokens(corpus(spark, []), str(tmp_path)).isEmpty()


def test_jobs_match_reference_on_sample_data(spark, sample_dir, sample_documents):
    doc_ids, texts = (
        [row[name] for row in sample_documents] for name in ("doc_id", "text")
    )
    counts = map(len, reference_token_ids(BYTE_LEVEL, texts))
    assert collect_sorted(queries.token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), count, count > 512)
        for doc_id, text, count in zip(doc_ids, texts, counts)
    ]
    token_arrays = [
        np.array([*ids, 1], "<u4") for ids in reference_token_ids(WORD_LEVEL, texts)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = zip(
        doc_ids, starts, map(len, token_arrays), map(zlib.crc32, token_arrays)
    )
    assert collect_sorted(queries.packed_tokens(spark, sample_dir)) == list(expected)


def test_cache_size_limit_includes_ids_and_offsets(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 100_000)
    encoder = Encoder(Path(tokenizer_path(WORD_LEVEL)).read_bytes(), ".json", 1 << 16)
    for start in range(10**9, 10**9 + 5000, 100):
        encoder.encode(pa.array([" ".join(map(str, range(start, start + 100)))]))
        assert (
            encoder.known.nbytes
            + encoder.known_ids.nbytes
            + encoder.known_offsets.nbytes
            < 110_000
        )


def test_batch_with_many_pieces_matches_reference():
    texts = [" ".join(str(number % 977) for number in range(70_000)), "and a short one"]
    encoder = Encoder(
        Path(tokenizer_path(WORD_LEVEL)).read_bytes(), ".json", tokenizing.BATCH_BYTES
    )
    assert encoder.encode(pa.array(texts))[0].tolist() == sum(
        reference_token_ids(WORD_LEVEL, texts), []
    )
