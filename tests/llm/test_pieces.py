"""Test token counts against SentencePiece's unigram encoder, and sampling against brute-force enumeration."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from lakeferry.llm.lattice import Vocabulary
from lakeferry.llm.queries import (
    document_token_counts,
    load_piece_vocabulary,
    sampled_pieces,
)
from lakeferry.llm.segmentation import _encode_texts, decode, encode
from lakeferry.llm.token_counts import _count_text_tokens, count_tokens
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows

FRAGMENTS = [*" \n\t\r\0▁é漢𝔘😀.", "   ", "the", "ing", "aaaa", "----", "<s>", "<0x41>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
    max_size=4,
)


def load_sample_model():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return sentencepiece_model_pb2.ModelProto.FromString(model_bytes)


def build_unigram_model(scores: np.ndarray) -> bytes:
    """Serialize the sample vocabulary as a unigram model with the given scores."""
    model = load_sample_model()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, score in zip(model.pieces, scores):
        piece.score = score if piece.type == piece.NORMAL else 0
    return model.SerializeToString()


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=build_unigram_model(vocabulary.scores))


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_token_counts_match_sentencepiece(vocabulary, library, texts):
    assert _count_text_tokens(vocabulary, pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_tie_breaking_matches_sentencepiece(small_dir, tmp_path):
    # Scores are proportional to piece length, so all segmentations of a text tie.
    path = tmp_path / "tied.model"
    path.write_bytes(
        build_unigram_model(
            [-0.5 * len(piece.piece) for piece in load_sample_model().pieces]
        )
    )
    texts = [text for (text,) in read_sample_rows(small_dir, "documents", "text")]
    expected = [
        len(ids) for ids in SentencePieceProcessor(model_file=str(path)).encode(texts)
    ]
    assert (
        _count_text_tokens(Vocabulary(str(path)), pa.array(texts)).to_pylist()
        == expected
    )


def test_rejects_model_that_normalizes_text(tmp_path):
    model = load_sample_model()
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "folding.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        Vocabulary(str(tmp_path / "folding.model"))


def test_counts_tokens_for_sample_edge_case_and_empty_inputs(
    spark, medium_dir, odd_docs, no_docs, vocabulary, library
):
    for counts_df, rows in (
        (
            document_token_counts(spark, medium_dir),
            read_sample_rows(medium_dir, "documents", "doc_id", "text"),
        ),
        (count_tokens(odd_docs, vocabulary), EDGE_CASE_ROWS),
        (count_tokens(no_docs, vocabulary), []),
    ):
        assert_rows_equal(
            counts_df,
            *((doc_id, len(library.encode(text or ""))) for doc_id, text in rows),
        )


@settings(deadline=None, max_examples=100)
@given(TEXTS)
def test_sampling_is_lossless_for_arbitrary_text(vocabulary, texts):
    samples = _encode_texts(
        vocabulary, 0.1, pa.array(texts), pa.array(range(len(texts)))
    ).to_pylist()
    for text, row in zip(texts, samples):
        decoded = b"".join(
            vocabulary.spellings[piece_id].as_py() for piece_id in row["piece_ids"]
        )
        assert row["lossless"] and decoded == (f" {text}".encode() if text else b"")


def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary):
    def enumerate_segmentations(text: str) -> list[tuple[int, ...]]:
        prefixes = [
            text[:end]
            for end in range(1, len(text) + 1)
            if text[:end] in vocabulary.pieces
        ]
        return [
            (vocabulary.pieces[prefix], *rest)
            for prefix in prefixes
            for rest in enumerate_segmentations(text[len(prefix) :])
        ] or [()]

    num_samples = 40_000
    weights = {
        ids: math.exp(0.15 * vocabulary.scores[list(ids)].sum())
        for ids in enumerate_segmentations(" therein")
    }
    samples = _encode_texts(
        vocabulary,
        0.15,
        pa.array(["therein"] * num_samples),
        pa.array(np.arange(num_samples) << 20),
    )
    observed = Counter(map(tuple, samples.field("piece_ids").to_pylist()))
    assert set(observed) <= set(weights) and len(observed) > 20
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed[ids] - expected) < 5 * math.sqrt(expected) + 2


def test_sampling_depends_on_seed_and_doc_id_but_not_partitioning(odd_docs, vocabulary):
    def collect_samples(df, seed: int) -> Counter:
        return Counter(
            (row.doc_id, tuple(row.piece_ids))
            for row in encode(df, vocabulary, seed=seed).collect()
        )

    baseline = collect_samples(odd_docs, 0)
    assert (
        baseline
        == collect_samples(odd_docs.repartition(3), 0)
        != collect_samples(odd_docs, 1)
    )
    assert len({ids for doc_id, ids in baseline if doc_id in (5, 6)}) == 2


def test_encode_decode_round_trips_edge_case_and_empty_inputs(
    odd_docs, no_docs, frame, vocabulary
):
    decoded_df = encode(odd_docs, vocabulary).select(
        "doc_id", decode("piece_ids", vocabulary), "lossless"
    )
    assert_rows_equal(
        decoded_df, *((doc_id, text or "", True) for doc_id, text in EDGE_CASE_ROWS)
    )
    assert encode(no_docs, vocabulary).isEmpty()
    ids_df = frame(
        "ids array<int>",
        (None,),
        ([1, None, vocabulary.pieces[" a"], int(vocabulary.byte_ids[0xFF])],),
    )
    assert_rows_equal(
        ids_df.coalesce(1).select(decode("ids", vocabulary)), ("",), ("a�",)
    )


def test_sentencepiece_decodes_sampled_pieces_to_original_text(spark, small_dir):
    processor = SentencePieceProcessor(
        model_proto=load_sample_model().SerializeToString()
    )
    decoded = [
        (row.doc_id, processor.decode(row.piece_ids))
        for row in sampled_pieces(spark, small_dir).collect()
    ]
    assert sorted(decoded) == sorted(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
