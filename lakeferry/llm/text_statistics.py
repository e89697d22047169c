"""Per-document text statistics and the features derived from them for the quality models."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, lit, log1p, sqrt

from lakeferry.llm.arrays import to_byte_buffers
from lakeferry.llm.batches import map_texts
from lakeferry.operators.joins import lookup_join

# ASCII character classes to count, keyed by output field.
_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_stops": b".,;:?",
    "n_exclamations": b"!",
}
_WORD_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_short_words",
    "n_distinct_words",
    "n_top_word",
    "n_repeat_words",
)
COUNT_FIELDS = (*_WORD_COUNT_FIELDS, "n_lines", "n_dup_lines", *_CHARACTER_CLASSES)
_SHORT_WORD_CHARS = 3
_REPEAT_NGRAM_SIZE = 3


class Feature(NamedTuple):
    """A feature defined as a raw count or a ratio of two counts."""

    count: str
    per: str | None = None
    is_share: bool = True


FEATURES = {
    "length": Feature("n_words", is_share=False),
    "word_length": Feature("word_chars", "n_words", is_share=False),
    "line_length": Feature("n_words", "n_lines", is_share=False),
    "short_words": Feature("n_short_words", "n_words"),
    "distinct_words": Feature("n_distinct_words", "n_words"),
    "top_word": Feature("n_top_word", "n_words"),
    "repeated_words": Feature("n_repeat_words", "n_words"),
    "repeated_lines": Feature("n_dup_lines", "n_lines"),
    "symbols": Feature("n_symbols", "word_chars"),
    "capitals": Feature("n_capitals", "word_chars"),
    "digits": Feature("n_digits", "word_chars"),
    "stops": Feature("n_stops", "word_chars"),
    "exclamations": Feature("n_exclamations", "word_chars"),
}


def text_counts(text: Column | str) -> Column:
    """Compute a struct of all `COUNT_FIELDS` over the full text. Null or empty texts get zeros.

    Words are split on ASCII whitespace, and characters are code points. Lines are split on LF, ignoring blank
    lines. n_dup_lines counts lines that duplicate an earlier one, n_repeat_words counts words in a trigram that
    occurs more than once, and n_top_word is the frequency of the most common word.
    """
    return map_texts(
        _compute_counts,
        f"struct<{', '.join(f'{name}:bigint' for name in COUNT_FIELDS)}>",
        text,
    )


def document_counts(docs: DataFrame) -> DataFrame:
    """Return doc_id and `counts` (see `text_counts`) for each row."""
    return docs.select("doc_id", text_counts("text").alias("counts"))


def features(counts: Column) -> Column:
    """Compute `FEATURES` as an array of finite values, using sqrt on proportions and log1p on sizes to reduce skew."""

    def compute_feature(feature: Feature) -> Column:
        ratio = counts[feature.count] / (
            greatest(counts[feature.per], lit(1)) if feature.per else 1
        )
        return sqrt(ratio) if feature.is_share else log1p(ratio)

    return array(*map(compute_feature, FEATURES.values()))


def examples(doc_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join `document_counts` output to `labels` to build training examples of doc_id, `features` and `label`.

    Duplicate labels count once. Null ids, `quality` values other than 0 or 1, and ids with conflicting labels
    are ignored.
    """
    quality = col("quality").cast("int")
    valid_labels = labels.filter(quality.isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(
        F.min(quality).alias("label"), F.max(quality).alias("greatest")
    ).filter("label = greatest")
    labelled = lookup_join(doc_counts, valid_labels, ["doc_id"], "inner")
    return labelled.select("doc_id", features(col("counts")).alias("features"), "label")


def _compute_counts(texts: pa.Array) -> pa.Array:
    counts = _count_words(texts) | _count_lines(texts) | _count_characters(texts)
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_FIELDS], COUNT_FIELDS
    )


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words, text_indices = _flatten_non_blank(pc.ascii_split_whitespace(texts))
    word_lengths = pc.utf8_length(words).to_numpy()
    word_codes, text_index_by_code = _factorize_per_text(words, text_indices)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_index_by_code, np.bincount(word_codes))

    # Word codes are unique to each text, so an n-gram that spans two texts never matches another.
    ngram_codes = word_codes
    for offset in range(1, _REPEAT_NGRAM_SIZE):
        ngram_codes = _factorize_pairs(ngram_codes[:-1], word_codes[offset:])
    is_repeated = np.zeros(len(word_codes), bool)
    is_repeated[
        np.flatnonzero(np.bincount(ngram_codes)[ngram_codes] > 1)[:, None]
        + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return {
        "n_words": np.bincount(text_indices, None, len(texts)),
        "word_chars": np.bincount(text_indices, word_lengths, len(texts)),
        "n_short_words": np.bincount(
            text_indices, word_lengths <= _SHORT_WORD_CHARS, len(texts)
        ),
        "n_distinct_words": np.bincount(text_index_by_code, None, len(texts)),
        "n_top_word": top_word_counts,
        "n_repeat_words": np.bincount(text_indices, is_repeated, len(texts)),
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, text_indices = _flatten_non_blank(pc.split_pattern(texts, "\n"))
    line_counts = np.bincount(text_indices, None, len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(_factorize_per_text(lines, text_indices)[1], None, len(texts)),
    }


def _count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffers(texts)
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        class_by_byte[list(characters)] = class_id
    class_ids = class_by_byte[data]
    return {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), offsets))
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }


def _flatten_non_blank(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, returning the non-blank strings and the index of each one's source text."""
    values = lists.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(values), "")
    return (
        values.filter(is_non_blank),
        pc.list_parent_indices(lists).filter(is_non_blank).to_numpy(),
    )


def _factorize_per_text(
    values: pa.Array, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (text, value) pairs as integer codes, returning each value's code and each code's text index."""
    codes = _factorize_pairs(
        text_indices, values.dictionary_encode().indices.to_numpy()
    )
    text_index_by_code = np.empty(codes.max(initial=-1) + 1, np.int64)
    text_index_by_code[codes] = text_indices
    return codes, text_index_by_code


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
