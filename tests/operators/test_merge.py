"""Keyed maintenance, comparison, control counts and exact shares."""

from decimal import Decimal

import pytest

from lakeferry.operators.allocation import split_by_weight
from lakeferry.operators.control import (
    ControlCountError,
    verify_control_count,
    with_control_count,
)
from lakeferry.operators.latest import earliest_per_key, latest_per_key
from lakeferry.operators.merge import (
    apply_updates,
    differences,
    insert_new,
    successive_differences,
    upsert,
)
from tests.comparing import assert_rows, rows_of


@pytest.fixture
def target(frame):
    return frame(
        "key int, value string, note string",
        (1, "a", "x"),
        (1, "b", "y"),
        (2, "c", "z"),
        (None, "d", None),
    )


def test_updates_bring_their_nulls_and_insert_nothing(frame, target):
    staged = frame("key int, value string", (1, None), (3, "new"), (None, "none"))
    expected = [
        (1, None, "x", True),
        (1, None, "y", True),
        (2, "c", "z", False),
        (None, "d", None, False),
    ]
    assert_rows(apply_updates(target, staged, ["key"]), *expected)


def test_only_new_keys_are_inserted(frame, target):
    extended = insert_new(
        target, frame("key int, value string", (1, "old"), (3, "new")), ["key"]
    )
    assert rows_of(extended) - rows_of(target) == {(3, "new", None): 1}


def test_upsert_takes_the_last_staged_row_and_can_be_repeated(frame, target):
    staged = frame(
        "key int, value string, batch int",
        (2, "late", 2),
        (2, "early", 1),
        (3, "new", 1),
        (None, "no", 1),
    )
    once = upsert(target, staged, ["key"], ["batch"])
    assert rows_of(once) - rows_of(target) == {(2, "late", "z"): 1, (3, "new", None): 1}
    assert rows_of(upsert(once, staged, ["key"], ["batch"])) == rows_of(once)


def test_null_sorts_first_when_picking_a_row(frame):
    rows = frame(
        "key int, step int, value string",
        (1, None, "none"),
        (1, 1, "first"),
        (1, 2, None),
    )
    assert_rows(latest_per_key(rows, ["key"], ["step"]), (1, 2, None))
    assert_rows(earliest_per_key(rows, ["key"], ["step"]), (1, None, "none"))


def test_differences_tell_null_values_from_missing_rows(frame):
    previous = frame("key int, value int", (1, None), (2, None), (3, 5))
    current = frame("key int, value int", (1, None), (3, None), (4, None))
    found = differences(previous, current, ["key"], ["value"]).select("key", "change")
    assert_rows(found, (2, "removed"), (3, "changed"), (4, "added"))


def test_each_snapshot_is_compared_with_the_one_before_in_its_series(frame):
    rows = frame(
        "site string, day int, key int, value int",
        ("a", 1, 1, 1),
        ("a", 4, 1, 2),
        ("b", 2, 1, 3),
    )
    found = successive_differences(rows, ["site"], "day", ["key"], ["value"])
    assert_rows(
        found.select("site", "day", "previous_date", "change"), ("a", 4, 1, "changed")
    )


def test_control_count_shows_a_lost_row(target):
    extract = with_control_count(target)
    assert tuple(verify_control_count(extract)) == (4, 4)
    with pytest.raises(ControlCountError):
        verify_control_count(extract.filter("value <> 'c'"))


def test_left_over_cents_go_to_the_largest_remainders(frame):
    claims = [
        ("a", "1.00", 1),
        ("a", "1.00", 1),
        ("a", "1.00", 1),
        ("b", "-0.05", 0),
        ("b", "-0.05", 0),
    ]
    claims += [("c", "0.10", 1), ("c", "0.10", 2), ("c", "0.10", 0)]
    rows = [
        (line, group, Decimal(amount), weight)
        for line, (group, amount, weight) in enumerate(claims)
    ]
    shares = split_by_weight(
        frame("id int, pot string, cost decimal(14,2), w int", *rows),
        "pot",
        "cost",
        "w",
        "id",
    )
    found = [str(row.cost) for row in sorted(shares.collect())]
    assert found == ["0.34", "0.33", "0.33", "-0.03", "-0.02", "0.03", "0.07", "0.00"]
