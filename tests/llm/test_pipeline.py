"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from lakeferry.llm.queries import load_packing_tokenizer
from lakeferry.workspace import materialize_as_parquet
from tests.comparing import collect_row_counts
from tests.llm.corpus import EDGE_CASE_ROWS, read_sample_rows


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, frame, tmp_path):
    rows = read_sample_rows(medium_dir, "documents", "doc_id", "text")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_sample_rows(
            medium_dir, "labels", "doc_id", "quality"
        )
        if quality
    }
    longest_text = max(
        (
            text
            for doc_id, text in rows
            if doc_id in high_quality_ids and not any(map(str.isdigit, text))
        ),
        key=len,
    )
    # The email address and the low-quality variant of the text are synthetic.
    text = " ".join(longest_text.split(" ")[::-1]) + " kim@example.org"
    injected_rows = [
        (5001, text),
        (5002, text),
        (5003, text.replace(" ", "  ", 1)),
        (5004, text.replace(" ", "$$$ ")),
    ]
    docs_df = frame(
        "doc_id bigint, text string, n_chars bigint",
        *((*row, len(row[1])) for row in [*rows, *injected_rows]),
    )
    docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{medium_dir}/labels.parquet")

    chunks = sorted(
        collect_row_counts(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "ids"
        )
    )
    retained_ids = {doc_id for doc_id, *_ in chunks}
    assert retained_ids & {5001, 5002, 5003, 5004} == {5002} and len(
        retained_ids & high_quality_ids
    ) > 0.8 * len(high_quality_ids)
    *token_ids, eos_id = np.frombuffer(
        b"".join(token_bytes for doc_id, _, token_bytes in chunks if doc_id == 5002),
        "<u4",
    ).tolist()
    assert (load_packing_tokenizer()._tokenizer.decode(token_ids), eos_id) == (
        text.replace("kim@example.org", "[EMAIL]"),
        1,
    )


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(EDGE_CASE_ROWS, [14, 9, 8, 8]), ([], [0, 0, 0, 0])],
    ids=["odd", "none"],
)
def test_all_stages_handle_edge_cases_and_empty_input(
    spark, documents, frame, root, rows, sizes
):
    frame("doc_id bigint, quality int").write.parquet(f"{root}/labels.parquet")
    docs_df = input_df = documents(rows)
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for (name, stage), expected_count in zip(filter_stages, sizes, strict=True):
        docs_df = materialize_as_parquet(stage(spark, docs_df, root), name)
        assert (docs_df.dtypes, docs_df.count()) == (input_df.dtypes, expected_count)
    assert final_stage(spark, docs_df, root).filter("start = 0").count() == sizes[-1]
