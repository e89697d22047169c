"""Unigram token counting using a Viterbi search that does not materialize the tokens."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from lakeferry.llm.arrays import chunk_by_size
from lakeferry.llm.batches import map_texts
from lakeferry.llm.lattice import SPACE_MARKER, Vocabulary

_LATTICE_CHUNK_BYTES = 1 << 17


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the most likely segmentation of the full text. Returns 0 for null or empty text.

    Follows SentencePiece's unigram encoder: ties go to the path with the longest last piece, out-of-vocabulary
    characters count as one token per byte, and U+2581 is treated as a space. Scores are summed per word, so the
    rounding error that can accumulate in the encoder's single-precision total is not reproduced.
    """
    return map_texts(
        partial(_count_text_tokens, vocabulary), "bigint", text, portion_bytes=8 << 20
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return doc_id and `n_tokens` (see `token_count`) for each row, without a shuffle."""
    return docs.select("doc_id", token_count("text", vocabulary).alias("n_tokens"))


def _count_text_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    words = vocabulary.words(
        vocabulary.prefixed(pc.replace_substring(texts, SPACE_MARKER, " "))
    )
    counts = np.empty(len(words.distinct), np.int64)
    for chunk in chunk_by_size(
        pc.binary_length(words.distinct).to_numpy(), _LATTICE_CHUNK_BYTES
    ):
        counts[chunk] = _count_word_tokens(vocabulary, words.distinct[chunk])
    return pa.array(np.diff(words.running_totals(counts)))


def _count_word_tokens(vocabulary: Vocabulary, words: pa.Array) -> np.ndarray:
    """Count tokens per word, storing only each node's best path score and token count, with no backpointers."""
    lattice = vocabulary.lattice(words)
    scores = vocabulary.scores[lattice.pieces]
    in_degree = np.diff(lattice.edge_offsets)
    tokens_per_edge = lattice.per_edge(
        np.ones(len(vocabulary.scores), np.int8), vocabulary.unknown_id
    )
    best_scores = np.zeros(len(in_degree))
    counts = np.zeros(len(in_degree), np.int64)
    for nodes, edges, group_starts in lattice.levels():
        sources = lattice.sources[edges]
        path_scores = best_scores[sources] + scores[edges]
        best_scores[nodes] = np.maximum.reduceat(path_scores, group_starts)
        (tied_edges,) = (
            path_scores == best_scores[nodes].repeat(in_degree[nodes])
        ).nonzero()
        best_edges = tied_edges[tied_edges.searchsorted(group_starts)]
        counts[nodes] = counts[sources[best_edges]] + tokens_per_edge[edges][best_edges]
    return counts[lattice.word_ends]
