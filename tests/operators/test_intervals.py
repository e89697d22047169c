"""Test as-of joins and range totals against nested-loop reference implementations."""

import random
from datetime import date, timedelta

import pytest

from lakeferry.operators.intervals import range_totals, validity_ranges, value_as_of
from tests.comparing import assert_rows_equal

DAYS = [date(2024, 1, 1) + timedelta(days) for days in range(30)]
KEYS = [1, 1, 1, 2, 3, None]


@pytest.mark.parametrize("span_days", [1, 7])
def test_range_totals_count_each_covered_day(frame, span_days):
    choice = random.Random(span_days).choice
    facts = [
        (choice(KEYS), choice([*DAYS, None]), choice([None, -3, 1, 10]))
        for _ in range(150)
    ]
    ranges = [
        (choice([*KEYS, 4]), choice([*DAYS, None]), choice([*DAYS, None]))
        for _ in range(150)
    ]

    def reference_total(key, start, end) -> int:
        return sum(
            amount
            for fact_key, day, amount in facts
            if None not in (key, start, end, day, amount) and key == fact_key
            for offset in range(span_days)
            if start <= day + timedelta(offset) <= end
        )

    ranges_df = frame("k int, start_date date, end_date date", *ranges)
    facts_df = frame("k int, day date, n bigint", *facts)
    assert_rows_equal(
        range_totals(ranges_df, facts_df, ["k"], "day", ["n"], span_days),
        *((*row, reference_total(*row)) for row in ranges)
    )


def test_value_as_of_returns_latest_change_on_or_before_date(frame):
    choice = random.Random(0).choice
    changes = {(choice(KEYS), choice(DAYS)): value for value in range(15)}
    rows = [(choice(KEYS), choice([*DAYS, None])) for _ in range(100)]

    def reference_value_as_of(key, day) -> int | None:
        candidates = [
            change_key
            for change_key in changes
            if None not in (key, day) and change_key[0] == key and change_key[1] <= day
        ]
        return changes[max(candidates)] if candidates else None

    changes_df = frame(
        "k int, day date, value int",
        *((*change_key, value) for change_key, value in changes.items())
    )
    result_df = value_as_of(
        frame("k int, day date", *rows), changes_df, ["k"], "day", "value"
    )
    assert_rows_equal(result_df, *((*row, reference_value_as_of(*row)) for row in rows))


def test_validity_ranges_end_at_next_start_date(frame):
    changes_df = frame("k int, start date", (1, DAYS[5]), (1, DAYS[0]), (2, DAYS[1]))
    expected = [(1, DAYS[0], DAYS[5]), (1, DAYS[5], None), (2, DAYS[1], None)]
    assert_rows_equal(validity_ranges(changes_df, ["k"], "start", "end"), *expected)
