"""Test token IDs against the tokenizers library, and sequence packing against a piece-by-piece reference."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeferry.llm.byte_bpe import ByteBpe
from lakeferry.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    plan_packs,
)
from lakeferry.llm.queries import packed_pieces, load_packing_tokenizer
from tests.comparing import collect_row_counts
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


@pytest.fixture(scope="module")
def tokenizer():
    return load_packing_tokenizer()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def validate_sequence_sizes(pieces: list[dict], capacity: int) -> list[int]:
    """Assert that sequences are numbered from 0, have no gaps and fit the capacity, then return their token counts."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sizes[piece["sequence_id"]]
        sizes[piece["sequence_id"]] += piece["length"]
    assert sorted(sizes) == list(range(len(sizes))) and max(sizes.values()) <= capacity
    return list(sizes.values())


FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　'sé1Я漢😀.",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
    "x" * 300,
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tokenizers_library(tokenizer, ids_of, texts):
    assert tokenizer._encode(pa.array(texts)).to_pylist() == [
        as_bytes(ids_of(text)) for text in texts
    ]


def test_pretokenization_matches_library_for_low_code_points(tokenizer, ids_of):
    text = " ".join(
        f"a{character}b 1{character}2 {character}{character}."
        for character in map(chr, range(0x600))
    )
    assert tokenizer._encode(pa.array([text])).to_pylist() == [as_bytes(ids_of(text))]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="tokenizer"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_worst_fit_decreasing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and pack_sizes[0] + length <= 24:
            pack_sizes[0] += length
        else:
            pack_sizes.append(length)
        pack_sizes.sort()
    plan = plan_packs(histogram, 24)
    packed_counts = Counter()
    for pattern in plan:
        packed_counts.update(
            {length: count * pattern.packs for length, count in pattern.contents}
        )
    assert packed_counts == histogram and len(plan) <= 2 * len(histogram)
    assert (
        sorted(pattern.tokens for pattern in plan for _ in range(pattern.packs))
        == pack_sizes
    )


def test_edge_case_documents_round_trip_through_packing(odd_docs, tokenizer, ids_of):
    packed_df = pack(tokenize_and_chunk(odd_docs, tokenizer, 1, 64), 64)
    pieces = packed_df.toArrow().to_pylist()
    validate_sequence_sizes(pieces, 64)
    sequences = dict(
        collect_row_counts(
            assemble_sequences(packed_df, 0, 64), "sequence_id", "ids"
        ).keys()
    )
    assert {len(ids) for ids in sequences.values()} == {256}

    actual = Counter(
        (
            piece["doc_id"],
            piece["start"],
            sequences[piece["sequence_id"]][4 * piece["offset"] :][
                : 4 * piece["length"]
            ],
        )
        for piece in pieces
    )
    tokenized_docs = [(doc_id, [*ids_of(text), 1]) for doc_id, text in EDGE_CASE_ROWS]
    assert actual == Counter(
        (doc_id, start, as_bytes(ids[start : start + 64]))
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    )


def test_sample_documents_are_fully_packed_with_little_padding(
    spark, medium_dir, ids_of
):
    pieces = packed_pieces(spark, medium_dir).toArrow().to_pylist()
    ids_by_doc = {
        doc_id: [*ids_of(text), 1]
        for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text")
    }
    packed_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_tokens[piece["doc_id"]],
            len(token_ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            as_bytes(token_ids[piece["start"] :][: piece["length"]])
        )
        packed_tokens[piece["doc_id"]] += piece["length"]
    assert packed_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert np.mean(validate_sequence_sizes(pieces, 2048)) > 0.99 * 2048


def test_empty_input_returns_no_pieces(no_docs, tokenizer):
    assert pack(tokenize_and_chunk(no_docs, tokenizer, 1)).isEmpty()


def test_rejects_piece_exceeding_sequence_capacity(frame):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(frame("doc_id long, start long, length long", (1, 0, 9), (2, 0, 8)), 8)
