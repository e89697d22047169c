"""Test hierarchy operators against a naive traversal of each node's ancestors."""

import random

import pytest

from lakeferry.operators.hierarchy import descendants, find_roots, subtree_totals
from tests.comparing import assert_rows_equal


def chain(length: int, root_parent: int | None) -> dict:
    return {0: root_parent} | {node: node - 1 for node in range(1, length)}


def generate_random_parents(size: int) -> dict:
    rng = random.Random(size)
    return {node: rng.choice([None, -1, *range(size)]) for node in range(size)}


HIERARCHY_CASES = {
    "nothing": {},
    "rooted chain as long as a pass": chain(5, None),
    "dangling chain just beyond a pass": chain(6, -1),
    "long loop with a tail": chain(40, 29),
    "random parents": generate_random_parents(80),
}


@pytest.fixture(params=HIERARCHY_CASES.values(), ids=HIERARCHY_CASES)
def parents(request) -> dict:
    return request.param


@pytest.fixture
def links(frame, parents):
    return frame(
        "node int, parent int, weight bigint",
        *((node, parent, node**2 + 1) for node, parent in parents.items())
    )


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


def test_find_roots(links, parents):
    paths = [get_ancestor_path(parents, node) for node in parents]
    expected = [
        (
            (path[0], None, None)
            if parents[path[-1]] in path
            else (path[0], path[-1], len(path) - 1)
        )
        for path in paths
    ]
    assert_rows_equal(
        find_roots(links).select("node", "top.node", "depth").toDF(*"abc"), *expected
    )


def test_descendants(frame, links, parents):
    roots = [0, 0, 3, 35, -1, None]
    expected = [
        (root, node)
        for node in parents
        for root in set(roots)
        if root in get_ancestor_path(parents, node)
    ]
    assert_rows_equal(descendants(links, frame("root int", *zip(roots))), *expected)


def test_descendants_does_not_traverse_unrelated_deep_tree(frame, monkeypatch):
    monkeypatch.setattr(
        "lakeferry.operators.hierarchy._walk",
        lambda *_: pytest.fail("all links were walked"),
    )
    edges_df = frame(
        "node int, parent int",
        *chain(40, None).items(),
        (100, None),
        (101, 100),
        (102, 101)
    )
    assert_rows_equal(
        descendants(edges_df, frame("root int", (100,))),
        (100, 100),
        (100, 101),
        (100, 102),
    )


def test_subtree_totals(links, parents):
    expected = [
        (
            node,
            sum(
                descendant**2 + 1
                for descendant in parents
                if node in get_ancestor_path(parents, descendant)
            ),
        )
        for node in parents
    ]
    assert_rows_equal(subtree_totals(links, ["weight"]), *expected)
