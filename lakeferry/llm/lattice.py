"""Load a SentencePiece vocabulary as a unigram model and build word segmentation lattices from it."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lakeferry.llm.arrays import Words, sizes_to_offsets, concat_ranges

SPACE_MARKER = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10
_SCORE_STEP = 1 / 16
# Contains whitespace that a normalising model would collapse and characters that it would replace.
_NORMALIZATION_PROBE = (
    " a  \N{FULLWIDTH LATIN CAPITAL LETTER A}\N{LATIN SMALL LIGATURE FI}\t\n "
)
_NUM_CODE_POINTS = 0x110000


@dataclass(frozen=True)
class Lattice:
    """All segmentations of a batch of words. Nodes are positions in a word, and edges are the pieces ending there.

    Nodes are ordered by level (their character offset in the word), so dynamic programming can be vectorised
    across words. A node's incoming edges are contiguous, longest piece first. The last edge is always the single
    character before the node, with the unknown id if that character is out of vocabulary.
    """

    level_offsets: np.ndarray
    edge_offsets: np.ndarray
    character_bytes: np.ndarray
    pieces: np.ndarray
    sources: np.ndarray
    word_ends: np.ndarray

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield the node slice, edge slice and per-node offsets into that edge slice for each level after level 0."""
        node_bounds = self.level_offsets.tolist()
        edge_bounds = self.edge_offsets[self.level_offsets].tolist()
        for level in range(1, len(node_bounds) - 1):
            nodes = slice(node_bounds[level], node_bounds[level + 1])
            yield nodes, slice(
                edge_bounds[level], edge_bounds[level + 1]
            ), self.edge_offsets[nodes] - edge_bounds[level]

    def per_edge(self, piece_sizes: np.ndarray, unknown_id: int) -> np.ndarray:
        """Look up the size of each edge's piece, using the UTF-8 byte count for out-of-vocabulary characters."""
        sizes = piece_sizes[self.pieces]
        last_edges = self.edge_offsets[1:] - 1
        unknown_nodes = np.flatnonzero(self.pieces[last_edges] == unknown_id)
        sizes[last_edges[unknown_nodes]] = self.character_bytes[unknown_nodes]
        return sizes


class Vocabulary:
    """The pieces of a SentencePiece model file with their log-probabilities.

    A unigram model provides log-probabilities directly. A BPE model only ranks its pieces, so their
    log-probabilities are derived from Zipf's law and quantised so that floating-point sums are exact. The model's
    ids are preserved in both cases. For lossless encoding, the model must have byte fallback and must not
    normalise text. The file is read once, on construction, and its content is serialised to tasks.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.unknown_id = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        normalized = model.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARKER, " ")
        if self.unknown_id in self.byte_ids or normalized not in (
            _NORMALIZATION_PROBE,
            " " + _NORMALIZATION_PROBE,
        ):
            raise ValueError(
                "the model must have byte fallback and must not normalise texts"
            )
        self.prefix = normalized.removesuffix(_NORMALIZATION_PROBE)

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.pieces = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in ids
        }
        self.scores = np.zeros(len(model))
        self.scores[ids] = _to_log_probabilities(np.array(model.get_score(ids)))
        self.scores[self.unknown_id] = self.scores.min() - _UNKNOWN_PENALTY

    def prefixed(self, texts: pa.Array) -> pa.Array:
        """Prepend the model's dummy prefix (a space for most models) to each non-empty text."""
        prefix = pa.scalar(self.prefix, texts.type)
        empty = pa.scalar("", texts.type)
        return pc.if_else(
            pc.equal(texts, empty),
            texts,
            pc.binary_join_element_wise(prefix, texts, empty),
        )

    def words(self, texts: pa.Array) -> Words:
        """Split `prefixed` texts into words between characters that are never adjacent within a piece."""
        return Words.cut(
            texts, lambda data: self._apart[data[:-1].astype(np.uint16) << 8 | data[1:]]
        )

    def lattice(self, words: pa.Array) -> Lattice:
        """Build the lattice by matching all pieces against all words in a single Aho-Corasick pass."""
        joined = self._separator + self._separator.join(
            words.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        # Matches are ordered by end position, longest first. Each position also gets a single-character edge.
        ends, matches = (
            np.fromiter(chain.from_iterable(self._automaton.iter(joined)), np.int32)
            .reshape(-1, 2)
            .T
        )
        in_degree = np.bincount(ends, minlength=len(code_points)) + 1
        offsets = sizes_to_offsets(in_degree)
        pieces = np.empty(offsets[-1], np.int32)
        pieces[np.arange(len(ends)) + ends] = matches
        pieces[offsets[1:] - 1] = self._character_ids[code_points]

        lengths = pc.utf8_length(words).to_numpy() + 1
        depth = concat_ranges(np.zeros_like(lengths), lengths)
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max())), kind="stable"
        )
        position_to_node = np.empty_like(depth_order)
        position_to_node[depth_order] = np.arange(len(depth_order))
        in_degree = in_degree[depth_order]
        pieces = pieces[concat_ranges(offsets[depth_order], in_degree)]
        return Lattice(
            level_offsets=sizes_to_offsets(np.bincount(depth)),
            edge_offsets=sizes_to_offsets(in_degree),
            character_bytes=np.searchsorted(
                [0, 0x80, 0x800, 0x10000], code_points[depth_order], "right"
            ),
            pieces=pieces,
            sources=position_to_node[
                np.repeat(depth_order, in_degree) - self._lengths[pieces]
            ],
            word_ends=position_to_node[np.cumsum(lengths) - 1],
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes that each id decodes to; empty for control ids."""
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in self.pieces.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        return pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(len(self.scores))],
            pa.large_binary(),
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, piece_id in self.pieces.items():
            if len(piece) > 1:
                automaton.add_word(piece, piece_id)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _character_ids(self) -> np.ndarray:
        code_point_to_id = {
            ord(piece): piece_id
            for piece, piece_id in self.pieces.items()
            if len(piece) == 1
        }
        ids = np.full(_NUM_CODE_POINTS, self.unknown_id, np.int32)
        ids[list(code_point_to_id)] = list(code_point_to_id.values())
        return ids

    @cached_property
    def _lengths(self) -> np.ndarray:
        lengths = np.ones(len(self.scores), np.int64)
        lengths[list(self.pieces.values())] = list(map(len, self.pieces))
        return lengths

    @cached_property
    def _separator(self) -> str:
        """A character that occurs in no multi-character piece, so matches cannot cross it."""
        used_chars = set("".join(piece for piece in self.pieces if len(piece) > 1))
        return next(
            character
            for character in map(chr, count(ord("\n")))
            if character not in used_chars
        )

    @cached_property
    def _apart(self) -> np.ndarray:
        """Boundary lookup by byte pair: true if the second byte starts a character and no piece contains the pair."""
        is_boundary = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        encoded = map(str.encode, self.pieces)
        is_boundary[
            [
                first << 8 | second
                for piece in encoded
                for first, second in zip(piece, piece[1:])
            ]
        ] = False
        return is_boundary


def _to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert all-integer scores (BPE ranks) to quantised Zipf log-probabilities; return other scores unchanged."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.round(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP
