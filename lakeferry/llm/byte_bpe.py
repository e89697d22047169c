"""Byte-level BPE tokenization that encodes each distinct word in a batch only once."""

import json
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from tokenizers import Tokenizer

from lakeferry.llm.arrays import (
    Words,
    from_byte_buffers,
    to_byte_buffers,
    sizes_to_offsets,
    concat_ranges,
)
from lakeferry.llm.batches import map_texts

ID_BYTES = 4

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that represent themselves in the vocabulary. The rest map, in order, to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A space followed by a short word in ASCII or in the Latin, Greek or Cyrillic alphabet.
_SIMPLE_WORD_PATTERN = r"^ [!-~\x{C0}-\x{4FF}][\t-\r -~\x{A1}-\x{4FF}]*$"
_MAX_SIMPLE_WORD_BYTES = 256


class ByteBpe:
    """Encoder that produces the same ids as `tokenizers` for a tokenizer file, without adding special tokens.

    Tokens never span a word and the following space, so words can be encoded independently. Simple words, the vast
    majority, are encoded by tiktoken with the same vocabulary, which is several times faster. The rest fall back to
    `tokenizers`: very long words, words containing a special token, and words in scripts where the two libraries'
    Unicode tables might differ. The file is read once on the driver and its content is serialized with the tasks.
    """

    def __init__(self, path: str):
        self._definition = Tokenizer.from_file(path).to_str()
        definition = json.loads(self._definition)
        _validate_byte_level_tokenizer(definition)
        self._special = [token["content"] for token in definition["added_tokens"]]
        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        unicode_to_byte = dict(enumerate(unprintable, 0x100))
        self._ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in definition["model"]["vocab"].items()
            if token not in self._special
        }

    def token_ids(self, text: Column | str) -> Column:
        """Return each text's token ids as a binary value of little-endian unsigned 32-bit integers."""
        return map_texts(self._encode, "binary", text, portion_bytes=4 << 20)

    def _encode(self, texts: pa.Array) -> pa.Array:
        words = Words.cut(texts, _find_word_boundaries)
        sizes = pc.binary_length(words.distinct).to_numpy()
        is_simple = pc.match_substring_regex(words.distinct, _SIMPLE_WORD_PATTERN)
        for special_token in self._special:
            is_simple = pc.and_not(
                is_simple, pc.match_substring(words.distinct, special_token)
            )
        is_simple = is_simple.to_numpy(zero_copy_only=False) & (
            sizes <= _MAX_SIMPLE_WORD_BYTES
        )
        order = np.argsort(~is_simple, kind="stable")

        simple_ids = self._merger.encode_to_numpy(
            str(to_byte_buffers(words.distinct.filter(is_simple))[0], "utf-8")
        )
        fallback = self._tokenizer.encode_batch_fast(
            words.distinct.filter(~is_simple).to_pylist(), add_special_tokens=False
        )
        fallback = [encoding.ids for encoding in fallback]
        ids = np.concatenate(
            [simple_ids, np.fromiter(chain.from_iterable(fallback), np.uint32)]
        ).astype("<u4")
        # Tokens and words cover the same bytes, so a word's first token starts at the same byte offset as the word.
        first_tokens = np.searchsorted(
            sizes_to_offsets(self._token_sizes[simple_ids]),
            sizes_to_offsets(sizes[is_simple]),
        )
        token_counts = np.concatenate(
            [np.diff(first_tokens), np.fromiter(map(len, fallback), np.int64)]
        )

        starts, lengths = np.empty((2, len(order)), np.int64)
        starts[order], lengths[order] = (
            sizes_to_offsets(token_counts)[:-1],
            token_counts,
        )
        ordered_ids = ids[
            concat_ranges(starts[words.occurrences], lengths[words.occurrences])
        ]
        return from_byte_buffers(
            ordered_ids.view(np.uint8), words.running_totals(lengths) * ID_BYTES
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_sizes(self) -> np.ndarray:
        return np.bincount(
            list(self._ranks.values()), list(map(len, self._ranks))
        ).astype(np.int64)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark a boundary before each space that follows a visible ASCII character or a two-byte one from U+00C0 up."""
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= data[:-1] > 0xC2
    return is_visible_char_end[:-1] & (data[1:] == 0x20)


def _validate_byte_level_tokenizer(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer["use_regex"]
    ):
        raise ValueError("the tokenizer is not a byte-level BPE")
    unsupported_options = (
        definition["normalizer"],
        definition["truncation"],
        definition["padding"],
        model["dropout"],
    )
    if any(unsupported_options) or pre_tokenizer["add_prefix_space"]:
        raise ValueError(
            "the tokenizer must not normalise, prefix, truncate or pad texts, or drop merges"
        )
    merge_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    if merge_ids != sorted(set(merge_ids)):
        raise ValueError("the tokenizer's ids are not in the order of its merges")
