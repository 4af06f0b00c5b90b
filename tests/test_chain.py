"""The chain that landed blocks form, against a plain walk over made-up forks, gaps and breaks."""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators.chain import canonical_chain, off_chain
from tests.builders import block, blocks_df


def walk(nodes):
    """Block by block: depths from the bottom up, then the best block from the top down."""
    by_number = {}
    for node in sorted(nodes):
        by_number.setdefault(node[0], []).append(node)

    def parents(node):
        return [p for p in by_number.get(node[0] - 1, []) if p[1] == node[2]]

    depth = {}
    for number in sorted(by_number):
        for node in by_number[number]:
            depth[node] = 1 + max([depth[p] for p in parents(node)], default=0)
    numbers = sorted(by_number, reverse=True)
    chain, candidates = [], by_number[numbers[0]]
    for i in range(len(numbers)):
        best = min(candidates, key=lambda n: (-depth[n], n[1], n[2]))
        chain.append((*best, bool(parents(best))))
        if i + 1 < len(numbers):
            candidates = parents(best) or by_number[numbers[i + 1]]
    return sorted(chain)


def landed(spark, nodes):
    rows = []
    for number, block_id, previous in nodes:
        row = list(block(number, "feed-a", "2024-01-01 00:00:00", [[]], block_id=block_id))
        row[4] = previous
        rows.append(tuple(row))
    return blocks_df(spark, rows)


@pytest.mark.parametrize("seed", range(4))
def test_chain_equals_a_plain_walk(spark, seed):
    """Up to three blocks a number, some numbers missing, some links leading nowhere, one id with two parents."""
    rng = random.Random(seed)
    nodes, below = set(), ["none"]
    for number in range(1, 60):
        if rng.random() < 0.06:
            below = ["none"]
            continue
        ids = [f"{number}-{c}" for c in "abc"[: rng.choice([1, 2, 2, 3])]]
        for block_id in ids:
            for _ in range(rng.choice([1, 1, 1, 2])):
                nodes.add((number, block_id, rng.choice([*below, *below, *below, "nowhere"])))
        below = ids
    found = canonical_chain(landed(spark, [*nodes, *list(nodes)[:5]]))
    assert sorted(tuple(r) for r in found.collect()) == walk(nodes)


def test_the_longer_of_two_long_branches_wins(spark):
    main = [(n, f"m{n}", f"m{n - 1}") for n in range(1, 41)]
    # This branch has smaller ids all the way, but begins later.
    side = [(n, f"a{n}", f"a{n - 1}") for n in range(5, 41)]
    blocks = landed(spark, main + side)
    found = canonical_chain(blocks)
    assert sorted(tuple(r)[:3] for r in found.collect()) == main
    aside = off_chain(blocks, found)
    assert sorted(r["block_id"] for r in aside.collect()) == sorted(n[1] for n in side)
    assert aside.columns == blocks.columns


def test_no_blocks_form_no_chain(spark):
    assert canonical_chain(landed(spark, [])).collect() == []
