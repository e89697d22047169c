"""Corpus processing CLI. Each command reads one Parquet dataset and writes another, so a scheduler can chain them."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeferry.llm import (
    discriminant,
    packing,
    quality_rules,
    repeats,
    segmentation,
    simhash,
)
from lakeferry.llm.byte_bpe import ByteBpe
from lakeferry.llm.digest_index import DigestIndex
from lakeferry.llm.lattice import Vocabulary
from lakeferry.llm.main_text import extract_articles
from lakeferry.llm.pii import mask_pii
from lakeferry.llm.text_statistics import document_counts, examples
from lakeferry.llm.token_counts import count_tokens
from lakeferry.session import build_session
from lakeferry.sources.formats import read_dataset, write_dataset
from lakeferry.workspace import materialize_as_parquet

Options = argparse.Namespace

OPTIONS = {
    "--input": {"required": True, "help": "the dataset to read"},
    "--output": {
        "required": True,
        "help": "the dataset to write; an earlier one gives way once this is whole",
    },
    "--labels": {
        "required": True,
        "help": "a dataset that gives some doc_id a quality of 0 or 1",
    },
    "--threshold": {
        "type": float,
        "default": discriminant.THRESHOLD,
        "help": "the least score that is kept",
    },
    "--max-examples": {
        "type": int,
        "default": quality_rules.MAX_EXAMPLES,
        "help": "the labels to learn from",
    },
    "--index": {
        "required": True,
        "help": "the folder of the digest index, which is made if it is missing",
    },
    "--buckets": {
        "type": int,
        "help": "for a new index; allow one for some ten million texts",
    },
    "--shingle-words": {"type": int, "default": simhash.SHINGLE_WORDS},
    "--max-distance": {
        "type": int,
        "default": simhash.MAX_DISTANCE,
        "help": "in bits, of 64",
    },
    "--min-length": {
        "type": int,
        "default": repeats.MIN_LENGTH,
        "help": "the shortest repeat, in bytes",
    },
    "--model": {"required": True, "help": "a SentencePiece model file"},
    "--alpha": {
        "type": float,
        "default": segmentation.ALPHA,
        "help": "lower values give more varied pieces",
    },
    "--seed": {"type": int, "default": 0, "help": "take another for each epoch"},
    "--tokenizer": {
        "required": True,
        "help": "the JSON file of a byte-level BPE tokenizer",
    },
    "--end-id": {
        "required": True,
        "type": int,
        "help": "the id that ends each document and pads each sequence",
    },
    "--capacity": {
        "type": int,
        "default": packing.MAX_SEQUENCE_LENGTH,
        "help": "the tokens in a sequence",
    },
}


def run_extract(pages: DataFrame, options: Options) -> DataFrame:
    """Extract the main text of each web page as a document."""
    return extract_articles(pages).withColumnRenamed("page_id", "doc_id")


def run_classify(docs: DataFrame, options: Options) -> DataFrame:
    """Drop low-quality documents using a discriminant classifier trained on the labelled ones."""
    return discriminant.drop_low_quality(
        docs, read_dataset(docs.sparkSession, options.labels), options.threshold
    )


def run_rules(docs: DataFrame, options: Options) -> DataFrame:
    """Keep the documents that pass both the fixed quality rules and the rules learned from the labels."""
    labelled = materialize_as_parquet(
        examples(
            document_counts(docs), read_dataset(docs.sparkSession, options.labels)
        ),
        "examples",
    )
    return quality_rules.QualityRules.fit(labelled, options.max_examples).accepted(docs)


def run_exact_dedup(docs: DataFrame, options: Options) -> DataFrame:
    """Remove exact duplicates within and across batches, and add new texts to the index."""
    return DigestIndex(docs.sparkSession, options.index, options.buckets).deduplicate(
        docs
    )


def run_near_dedup(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, options.shingle_words, options.max_distance
    )


def run_passage_dedup(docs: DataFrame, options: Options) -> DataFrame:
    """Remove every passage that duplicates an earlier one."""
    return repeats.drop_repeated_passages(docs, options.min_length)


def run_mask(docs: DataFrame, options: Options) -> DataFrame:
    """Replace PII with a placeholder naming its type."""
    return mask_pii(docs)


def run_count(docs: DataFrame, options: Options) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(docs, Vocabulary(options.model))


def run_encode(docs: DataFrame, options: Options) -> DataFrame:
    """Sample a reproducible subword segmentation of each document."""
    return segmentation.encode(
        docs, Vocabulary(options.model), options.alpha, options.seed
    )


def run_decode(encoded: DataFrame, options: Options) -> DataFrame:
    """Decode encoded documents back into text."""
    return encoded.select(
        "doc_id",
        segmentation.decode("piece_ids", Vocabulary(options.model)).alias("text"),
    )


def run_pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenize the documents and pack them into padded training sequences."""
    chunks = packing.tokenize_and_chunk(
        docs, ByteBpe(options.tokenizer), options.end_id, options.capacity
    )
    return packing.assemble_sequences(
        packing.pack(chunks, options.capacity), options.end_id, options.capacity
    )


COMMANDS = {
    "extract": (run_extract, ""),
    "classify": (run_classify, "--labels --threshold"),
    "rules": (run_rules, "--labels --max-examples"),
    "exact-dedup": (run_exact_dedup, "--index --buckets"),
    "near-dedup": (run_near_dedup, "--shingle-words --max-distance"),
    "passage-dedup": (run_passage_dedup, "--min-length"),
    "mask": (run_mask, ""),
    "count": (run_count, "--model"),
    "encode": (run_encode, "--model --alpha --seed"),
    "decode": (run_decode, "--model"),
    "pack": (run_pack, "--tokenizer --end-id --capacity"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the number of rows written."""
    options = _build_parser().parse_args(argv)
    input_df = read_dataset(
        SparkSession.getActiveSession() or build_session(), options.input
    )
    output_df = write_dataset(options.run(input_df, options), options.output)
    print(f"{output_df.count()} rows in {options.output}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeferry.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, flags) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag in ("--input", "--output", *flags.split()):
            subparser.add_argument(flag, **OPTIONS[flag])
    return parser
