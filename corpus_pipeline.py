"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Each result is
materialized to shared storage and read back, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length

from lakeferry.llm.digest_index import DigestIndex
from lakeferry.llm.discriminant import drop_low_quality
from lakeferry.llm.packing import tokenize_and_chunk, pack
from lakeferry.llm.pii import mask_pii
from lakeferry.llm.queries import END_ID, is_held_out, load_packing_tokenizer
from lakeferry.llm.simhash import drop_near_duplicates
from lakeferry.sources.tables import read_table
from lakeferry.workspace import scratch_path, materialize_as_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on their labels. Keep all if none are labeled."""
    return drop_low_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return DigestIndex(spark, scratch_path(spark, "digest-index")).deduplicate(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every row and recompute `n_chars` if the column exists."""
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, their checksum, and its position in a sequence."""
    chunks_df = tokenize_and_chunk(docs, load_packing_tokenizer(), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack(chunks_df).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", deduplicate_exact),
    ("simhash_near_dedup", deduplicate_near),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
