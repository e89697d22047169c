"""Queries that run each corpus operator on a directory's full `documents` or `pages` table, with output checksums.

Vocabulary files are loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from lakeferry.llm import discriminant, segmentation
from lakeferry.llm.byte_bpe import ByteBpe
from lakeferry.llm.digest_index import DigestIndex
from lakeferry.llm.discriminant import QualityDiscriminant
from lakeferry.llm.lattice import Vocabulary
from lakeferry.llm.main_text import extract_articles
from lakeferry.llm.packing import tokenize_and_chunk, pack
from lakeferry.llm.pii import PII_TYPES, detect_pii
from lakeferry.llm.quality_rules import QualityRules
from lakeferry.llm.repeats import remove_repeats
from lakeferry.llm.simhash import near_duplicate_groups
from lakeferry.llm.text_statistics import document_counts, examples
from lakeferry.llm.token_counts import count_tokens
from lakeferry.sources.tables import read_table
from lakeferry.workspace import scratch_path, materialize_as_parquet

END_ID = 1


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer used for sequence packing."""
    return ByteBpe(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the SentencePiece vocabulary used for subword sampling and token counting."""
    return Vocabulary(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
        )
    )


def is_held_out() -> Column:
    """Flag the third of doc ids held out from quality classifier training. Null ids have no label to hold out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences, with a checksum in place of its ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        load_packing_tokenizer(tokenizer_dir),
        END_ID,
    )
    return pack(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by exact text using a new digest index, and return the canonical id for each document."""
    indexed = DigestIndex(spark, scratch_path(spark, "digest-index")).add(
        read_table(spark, data_dir, "documents")
    )
    return indexed.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes removed per document as repeats of earlier 100-byte substrings, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a discriminant classifier trained on the labels outside the holdout set."""
    doc_counts = materialize_as_parquet(
        document_counts(read_table(spark, data_dir, "documents")), "counts"
    )
    model = QualityDiscriminant.fit(
        examples(
            doc_counts, read_table(spark, data_dir, "labels").filter(~is_held_out())
        )
    )
    scored = doc_counts.select(
        "doc_id",
        is_held_out().alias("held_out"),
        model.score(col("counts")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= discriminant.THRESHOLD).cast("int")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return a sampled segmentation of each document and whether it round-trips to the original text."""
    encoded = segmentation.encode(
        read_table(spark, data_dir, "documents"), load_piece_vocabulary(tokenizer_dir)
    )
    return encoded.withColumn("n_pieces", size("piece_ids").cast("bigint"))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely segmentation."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), load_piece_vocabulary(tokenizer_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-type counts and a digest of the spans detected by format."""
    format_spans = F.filter("spans", lambda span: ~span.learned)

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(format_spans, lambda span: span.kind == pii_type))
            .cast("bigint")
            .alias(f"n_{pii_type}")
        )

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the fixed and learned quality rules."""
    doc_counts = materialize_as_parquet(
        document_counts(read_table(spark, data_dir, "documents")), "counts"
    )
    rules = QualityRules.fit(
        examples(doc_counts, read_table(spark, data_dir, "labels"))
    )
    count_cols = [
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    return doc_counts.withColumn("verdict", rules.verdict(col("counts"))).select(
        "doc_id", *count_cols, "verdict.*"
    )
