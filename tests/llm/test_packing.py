"""Tests that packing keeps all token IDs, follows the sum-of-squares heuristic and is efficient."""

import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from footfall.llm import queries
from footfall.llm.packing import SumOfSquaresPacker, pack_documents, pack_pieces
from footfall.llm.token_ids import TokenEncoder
from tests.compare import assert_frames_equal, make_df, to_records
from tests.llm import corpus


@pytest.fixture(scope="module")
def tokenizer_file():
    return corpus.tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.fixture(scope="module", params=[queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def assert_same_ids(request):
    tokenizer_json = Path(corpus.tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    encoder = TokenEncoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    def assert_matches_reference(texts):
        actual = [
            ids
            for _, batch in encoder.encode(pa.array(texts))
            for ids in batch.to_pylist()
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    return assert_matches_reference


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_get_sequence_lengths(pieces, capacity):
    """Assert that no sequence has gaps, overlaps or excess tokens, and return their lengths."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.text() | st.text("aAbeéÉßΣσяЯİ.,!' \n1"), min_size=1, max_size=5))
def test_token_ids_match_reference_for_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_token_ids_match_reference_for_unicode_and_long_words(assert_same_ids):
    unicode_texts = [f"{c} {c}{c} a{c} {c}e. Ω{c}я" for c in map(chr, range(0x600))]
    assert_same_ids(
        [
            *unicode_texts,
            "a" * 20_000,
            corpus.generate_text(3000, seed=1).replace(" ", ""),
        ]
    )


def test_query_packs_all_pieces_with_high_utilization(
    spark, sample_data, tokenizer_file
):
    pieces = to_records(queries.packed_sequences(spark, sample_data))
    expected = expected_pieces(
        enumerate(corpus.sample_texts(sample_data)), tokenizer_file, 2048
    )
    assert sorted(tuple(piece.values())[:5] for piece in pieces) == [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    ]
    lengths = validate_and_get_sequence_lengths(pieces, 2048)
    assert sum(lengths) > 0.97 * 2048 * len(lengths)


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    rng = random.Random(3)
    packer = SumOfSquaresPacker(20)
    gaps = {}
    for length in (rng.randint(1, 20) for _ in range(400)):
        candidates = {**gaps, "new": 20}.items()
        best = min(
            sum_of_squares({**gaps, key: gap - length})
            for key, gap in candidates
            if gap >= length
        )
        sequence_id, offset = packer.place(length)
        assert offset == 20 - gaps.get(sequence_id, 20)
        gaps[sequence_id] = 20 - offset - length
        assert sum_of_squares(gaps) == best
    with pytest.raises(ValueError, match="1 to 20"):
        packer.place(21)


@pytest.mark.parametrize(
    ("shortest", "longest", "waste"), [(1, 1500, 0.002), (300, 900, 0.02)]
)
def test_placement_order_keeps_sequence_count_near_lower_bound(
    shortest, longest, waste
):
    lengths = np.random.default_rng(1).integers(shortest, longest, 2000).tolist()
    placements = zip(*SumOfSquaresPacker(2048).place_all(lengths), lengths)
    pieces = [
        dict(zip(("sequence_id", "offset", "length"), placement))
        for placement in placements
    ]
    assert (
        len(validate_and_get_sequence_lengths(pieces, 2048))
        <= sum(lengths) / 2048 * (1 + waste) + 1
    )


def test_packs_duplicate_rows_exceeding_shard_size_without_gaps(spark):
    duplicates_df = spark.range(70_002).selectExpr(
        "1L AS doc_id", "0 AS piece", "3L AS length"
    )
    assert set(
        validate_and_get_sequence_lengths(
            to_records(pack_pieces(duplicates_df, shards=5, capacity=9)), 9
        )
    ) == {9}


def test_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(5)
    rows = [(doc_id, 0, rng.randint(1, 50)) for doc_id in range(3000)]
    pieces_df = make_df(spark, rows, "doc_id long, piece int, length long")
    packed_df = pack_pieces(
        corpus.with_clashing_columns(pieces_df, "offset"), shards=5, capacity=50
    )
    lengths = validate_and_get_sequence_lengths(to_records(packed_df), 50)
    assert sum(lengths) > 0.95 * 50 * len(lengths)
    corpus.assert_extra_columns_preserved(to_records(packed_df))
    repacked_df = pack_pieces(pieces_df.repartition(7), shards=5, capacity=50)
    assert_frames_equal(repacked_df, packed_df.select(repacked_df.columns))


def test_preserves_token_ids_for_edge_case_rows(spark, tokenizer_file):
    at_capacity, over_capacity = "a " * 63, "a " * 64
    rows = [
        *enumerate(
            [
                *corpus.EDGE_CASE_TEXTS,
                at_capacity,
                over_capacity,
                corpus.generate_text(100_000, seed=2),
            ]
        )
    ]
    rows += [(None, "no id"), (4, "one"), (4, "another text")]
    df = corpus.with_clashing_columns(corpus.documents(spark, rows), "ids", "length")
    pieces = to_records(pack_documents(df, tokenizer_file, capacity=64))
    validate_and_get_sequence_lengths(pieces, 64)
    actual = Counter(tuple(piece.values())[:5] for piece in pieces)
    assert actual == Counter(expected_pieces(rows, tokenizer_file, 64))
    assert pack_documents(df.limit(0), tokenizer_file).collect() == []
