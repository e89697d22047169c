"""Small synthetic corpora for the tests."""

import random
from pathlib import Path

import pyarrow.parquet as pq

# Extra columns whose names collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "KEY_",
    "counts",
    "spans",
    "fingerprint",
    "digest",
    "length",
    "start",
    "kept",
    "score",
)
COLUMNS = "doc_id bigint, text string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMN_NAMES
)
SYLLABLES = "an ber ción de é er ing la ment on ou que sch th ü".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate random sentences. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1], k=num_words)
    return "".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + separator
        for separator in separators
    ).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "One"),
    (5, generate_text(90, 1)),
    (5, generate_text(90, 1)),
    (6, generate_text(90, 1)),
    (7, generate_text(70, 2)),
    (7, generate_text(70, 3)),
    (None, generate_text(70, 2)),
    (None, generate_text(80, 4)),
    (None, None),
    (-8, "Ünï\x00code ▁ 😀𝔘  漢字  x  y <|endoftext|> it's  \n\n ÀB"),
    (2**40, generate_text(30_000, 5)),
]


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )
