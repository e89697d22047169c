"""SentencePiece encoding with subword sampling, and decoding.

Based on Kudo, "Subword Regularization" (2018), using forward-filtering backward-sampling. The forward pass runs
once per distinct word and sums the weights of all paths to each lattice node. A path is then sampled backwards
from the end node for each occurrence of the word.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64

from lakeferry.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    chunk_by_size,
    concat_ranges,
)
from lakeferry.llm.batches import map_texts
from lakeferry.llm.lattice import Lattice, Vocabulary

ALPHA = 0.3
_LATTICE_CHUNK_BYTES = 1 << 17
_PATHS_PER_BATCH = 1 << 15
_NO_ID = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Sample a segmentation of each full text, weighted by its probability raised to the power `alpha`.

    Returns doc_id, `piece_ids` and `lossless` (whether the ids decode back to the text). Random draws depend only
    on `seed`, doc_id and the position in the text, so results are deterministic across retries and partitionings;
    use a different seed for each epoch. Duplicate rows get identical ids, null doc_ids share one random key, and
    null or empty texts have no pieces. Out-of-vocabulary characters, including a literal space marker (U+2581),
    fall back to byte pieces.
    """
    rng_key = xxhash64(lit(seed).cast("bigint"), col("doc_id").cast("bigint"))
    kernel = partial(_encode_texts, vocabulary, alpha)
    encoded = map_texts(
        kernel,
        "struct<piece_ids:array<int>, lossless:boolean>",
        "text",
        rng_key,
        portion_bytes=4 << 20,
    )
    return docs.select("doc_id", encoded.alias("drawn")).select("doc_id", "drawn.*")


def decode(piece_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode piece ids to text. Null arrays, null ids and control ids decode to ""; invalid bytes become U+FFFD."""

    def apply(batch: pa.Array) -> pa.Array:
        return _decode_ids(vocabulary, batch).cast(pa.binary())

    return make_valid_utf8(arrow_udf(apply, "binary")(piece_ids).cast("string"))


def _decode_ids(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(vocabulary.spellings.take(ids.flatten()))
    texts = from_byte_buffers(
        data,
        offsets[sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    unprefixed = pc.binary_replace_slice(texts, 0, len(vocabulary.prefix), "")
    return pc.if_else(pc.starts_with(texts, vocabulary.prefix), unprefixed, texts)


def _encode_texts(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    prefixed = vocabulary.prefixed(texts)
    data, text_starts = to_byte_buffers(prefixed)
    words = vocabulary.words(prefixed)
    word_bytes = pc.binary_length(words.distinct).to_numpy()
    end_offsets = np.cumsum(word_bytes[words.occurrences])
    # Adding a byte's batch offset gives an RNG counter that depends only on the row key and the offset in the text.
    rng_offsets = np.repeat(
        keys.to_numpy() - text_starts[:-1], np.diff(words.text_offsets)
    )

    ids_by_offset = np.full(len(data), _NO_ID, np.int32)
    for chunk in chunk_by_size(word_bytes, _LATTICE_CHUNK_BYTES):
        sampler = _LatticeSampler(
            vocabulary, vocabulary.lattice(words.distinct[chunk]), alpha
        )
        occurrence_indices = np.flatnonzero(
            (words.occurrences >= chunk.start) & (words.occurrences < chunk.stop)
        )
        for batch in np.array_split(
            occurrence_indices, len(occurrence_indices) // _PATHS_PER_BATCH + 1
        ):
            sampler.draw_paths(
                words.occurrences[batch] - chunk.start,
                end_offsets[batch],
                rng_offsets[batch],
                data,
                ids_by_offset,
            )
    piece_starts = np.flatnonzero(ids_by_offset != _NO_ID)
    ids = pa.ListArray.from_arrays(
        np.searchsorted(piece_starts, text_starts), ids_by_offset[piece_starts]
    )
    lossless = pc.equal(_decode_ids(vocabulary, ids), texts.cast(pa.large_binary()))
    return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])


class _LatticeSampler:
    """Samples lattice paths, using a forward pass to compute each edge's probability given its target node."""

    def __init__(self, vocabulary: Vocabulary, lattice: Lattice, alpha: float):
        log_weights = alpha * vocabulary.scores[lattice.pieces]
        in_degree = np.diff(lattice.edge_offsets)
        forward = np.zeros(len(in_degree))
        self._chances = np.empty(len(log_weights))
        for nodes, edges, group_starts in lattice.levels():
            path_scores = forward[lattice.sources[edges]] + log_weights[edges]
            max_scores = np.maximum.reduceat(path_scores, group_starts)
            scaled = np.exp(path_scores - max_scores.repeat(in_degree[nodes]))
            sums = np.add.reduceat(scaled, group_starts)
            forward[nodes] = max_scores + np.log(sums)
            self._chances[edges] = scaled / sums.repeat(in_degree[nodes])
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._chances[lattice.edge_offsets[1:] - 1] = np.inf
        self._bytes = lattice.per_edge(
            pc.binary_length(vocabulary.spellings).to_numpy(), vocabulary.unknown_id
        )
        self._vocabulary = vocabulary
        self._lattice = lattice

    def draw_paths(
        self,
        word_indices: np.ndarray,
        positions: np.ndarray,
        rng_offsets: np.ndarray,
        data: np.ndarray,
        ids_by_offset: np.ndarray,
    ) -> None:
        """Sample backwards from the word-end `positions`, writing each piece id at its start in `ids_by_offset`."""
        lattice = self._lattice
        nodes = lattice.word_ends[word_indices]
        while len(nodes):
            edges = self._choose_edges(
                lattice.edge_offsets[nodes], _splitmix_uniform(rng_offsets + positions)
            )
            pieces = lattice.pieces[edges]
            positions = positions - self._bytes[edges]
            nodes = lattice.sources[edges]
            ids_by_offset[positions] = pieces
            if len(unknown := np.flatnonzero(pieces == self._vocabulary.unknown_id)):
                fallback_positions = concat_ranges(
                    positions[unknown], self._bytes[edges[unknown]]
                )
                ids_by_offset[fallback_positions] = self._vocabulary.byte_ids[
                    data[fallback_positions]
                ]
            active = np.flatnonzero(nodes >= lattice.level_offsets[1])
            nodes = nodes[active]
            positions = positions[active]
            rng_offsets = rng_offsets[active]

    def _choose_edges(self, edges: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Advance from each node's first edge until the cumulative probability exceeds its uniform draw."""
        pending = np.arange(len(edges))
        while len(pending):
            draws = draws - self._chances[edges[pending]]
            (advancing,) = (draws >= 0).nonzero()
            pending = pending[advancing]
            draws = draws[advancing]
            edges[pending] += 1
        return edges


def _splitmix_uniform(counters: np.ndarray) -> np.ndarray:
    """Map each counter to a uniform value in [0, 1) using SplitMix64."""
    state = counters.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return ((state ^ state >> 31) >> 11).view(np.int64) * 2.0**-53
