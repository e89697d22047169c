"""Test format-based PII detection against reference regexes, and context-based detection on crafted examples.

All addresses, numbers and names in this file are synthetic.
"""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lakeferry.llm.pii import (
    PII_TYPES,
    BootstrapConfig,
    _extract_mentions,
    _find_seeds,
    detect_pii,
    mask_pii,
)
from lakeferry.llm.queries import personal_data
from tests.comparing import assert_rows_equal
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, read_sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARD = "4111 1111-1111 1111"
FRAGMENTS = [
    *"@.+- _()a01😀٣",
    "a@b.c",
    "1.2.3.4",
    "255",
    "256",
    "0000",
    "+1 555",
    CARD,
]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)][::-1]
    if kind == "card":
        doubled = "".join(str(2 * digit) for digit in digits[1::2])
        return (
            16 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(map(int, doubled))) % 10 == 0
        )
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def learned(
    make_docs, texts: list[str], config: BootstrapConfig = BootstrapConfig()
) -> set[tuple[str, str]]:
    rows = detect_pii(make_docs(enumerate(texts)), config).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if span.learned
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_seeds_equal_valid_reference_regex_matches(text):
    assert list(_find_seeds(text)) == reference_spans(text)


def test_long_character_runs_avoid_catastrophic_backtracking():
    for text in (
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "a." * 150_000 + "1",
        "+1" + " " * 300_000,
    ):
        assert not any(kind for kind, *_ in _extract_mentions(text))
    assert list(_find_seeds("0" * 9000 + "1.2.3.4")) == [("ip", 0, 9007)]


def test_sample_document_spans_match_reference(spark, medium_dir):
    rows_by_doc = {
        row.doc_id: row for row in personal_data(spark, medium_dir).collect()
    }
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        row, spans = rows_by_doc[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert [row[f"n_{kind}"] for kind in PII_TYPES] == [
            sum(span.startswith(kind) for span in spans) for kind in PII_TYPES
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.spans == ",".join(spans)


def test_bootstrapping_iteratively_learns_identifiers_from_seed_contexts(documents):
    local_numbers = [f"555-010{number}" for number in range(5)]
    texts = [
        *(f"Please call me on +1 202 555 01{number:02} today." for number in range(30)),
        *(f"Or call me on {number} today." for number in local_numbers),
        *(f"My pager is {number} again." for number in [*local_numbers, "555-0199"]),
        *(f"Just write to user{number}@example.org soon." for number in range(9)),
        "Do write to kim [at] example [dot] org soon, or write to somebody soon. Order 555-0777 has shipped.",
        *(
            f"The release is {version} now."
            for version in ("1.2.3.4", "1.2.3.5", "1.2.3.6", "1.2.3.7")
        ),
        *(f"The release is 2024.0{month} now." for month in range(1, 6)),
    ]
    first_iteration_matches = {
        ("email", "kim [at] example [dot] org"),
        *(("phone", number) for number in local_numbers),
    }
    assert (
        learned(
            documents, texts, BootstrapConfig(iterations=1, pattern_confidence=0.65)
        )
        == first_iteration_matches
    )
    assert learned(
        documents, texts, BootstrapConfig(pattern_confidence=0.65)
    ) == first_iteration_matches | {("phone", "555-0199")}


def test_duplicate_documents_do_not_increase_pattern_support(documents):
    assert not learned(
        documents,
        ["Call me on +1 202 555 0100 today."] * 50 + ["Call me on 555-0101 today."],
    )


def test_masking_changes_only_pii_spans(documents):
    text = f"😀 kim@example.org, 192.0.2.1 and {CARD}; +1 192.0.2.255 or 256.0.2.1."
    masked = "😀 [EMAIL], [IP] and [CARD]; [PHONE] or 256.0.2.1."
    docs_df = documents([*EDGE_CASE_ROWS, (5, text), (5, text), (None, text)])
    expected = [*EDGE_CASE_ROWS, (5, masked), (5, masked), (None, masked)]
    assert_rows_equal(
        mask_pii(docs_df), *((*row, *CONFLICTING_COLUMN_NAMES) for row in expected)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert mask_pii(no_docs).isEmpty()
