"""End-to-end tests for the corpus CLI, feeding each command's output into the next."""

import os

import pytest

from lakeferry.llm.cli import COMMANDS, main
from tests.comparing import assert_rows_equal, collect_row_counts
from tests.llm.corpus import generate_text, read_sample_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on an input dataset and returns the output path."""

    def run_command(input_path: str, command: str, *args: str) -> str:
        output_path = str(tmp_path / command)
        main([command, "--input", input_path, "--output", output_path, *args])
        return output_path

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_extract_dedup_pack_pipeline_produces_padded_sequences(spark, frame, run, root):
    texts = [generate_text(60, seed).replace("\n", " ") for seed in (1, 1, 2)]
    pages = [
        (page_id, None, f"<nav>Home</nav><p>{text}</p>")
        for page_id, text in enumerate(texts)
    ]
    frame("page_id bigint, url string, html string", *pages).write.parquet(
        f"{root}/pages"
    )
    docs_path = run(
        run(f"{root}/pages", "extract"),
        "exact-dedup",
        "--index",
        f"{root}/index",
        "--buckets",
        "2",
    )
    assert_rows_equal(
        spark.read.parquet(docs_path).select("doc_id", "text"),
        (1, texts[1]),
        (2, texts[2]),
    )

    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    (sequence,) = spark.read.parquet(
        run(docs_path, "pack", "--tokenizer", tokenizer_path, "--end-id", "50256")
    ).collect()
    assert (sorted(sequence.doc_ids), len(sequence.ids)) == ([1, 2], 4 * 2048)


def test_filtered_documents_round_trip_through_encode_and_decode(spark, run, small_dir):
    filtered_path = run(
        f"{small_dir}/documents.parquet",
        "rules",
        "--labels",
        f"{small_dir}/labels.parquet",
    )
    texts = collect_row_counts(spark.read.parquet(filtered_path), "doc_id", "text")
    assert texts and set(texts) < set(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )

    model_args = "--model", os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    assert (
        collect_row_counts(
            spark.read.parquet(
                run(run(filtered_path, "encode", *model_args), "decode", *model_args)
            )
        )
        == texts
    )
