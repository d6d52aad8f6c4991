"""Test pointer chain resolution and connected components against plain Python references."""

import random

import pytest

from tests.support import assert_rows_equal, settings
from tunegrove.operators import graphs
from tunegrove.operators.graphs import connected_components, resolve_pointer_chains
from tunegrove.session import create_small_table


def follow_pointer_chain(pointers, start):
    node, hops = start, 0
    while pointers.get(node, node) != node:
        node, hops = pointers[node], hops + 1
        if hops > len(pointers):
            return None, None, True
    return node, hops, False


def test_resolves_long_chains_and_detects_cycles(spark):
    rng = random.Random(4)
    pointers = {i: i + 1 for i in range(1100)}
    pointers |= {2000 + i: 2000 + (i + 1) % 64 for i in range(64)}
    pointers |= {source: rng.randrange(3000, 3320) for source in range(3000, 3300)}
    pointers |= {-1: 2005, -2: -2, -3: -2}
    pointers_df = create_small_table(
        spark, pointers.items(), "source bigint, target bigint"
    )
    assert_rows_equal(
        resolve_pointer_chains(pointers_df, "source", "target"),
        [
            (source, target, *follow_pointer_chain(pointers, source))
            for source, target in pointers.items()
        ],
    )


@pytest.mark.parametrize("last_links", [0, 100])
def test_finds_connected_components_across_arrow_batches(
    spark, monkeypatch, last_links
):
    monkeypatch.setattr(graphs, "LAST_LINKS", last_links)
    rng = random.Random(5)
    path = rng.sample(range(10**6), 600)
    edges = (
        list(zip(path, path[1:]))
        + [(-1, -leaf) for leaf in range(1, 400)]
        + [(-999, -999)]
    )
    edges += [
        (2**40 + rng.randrange(500), 2**40 + rng.randrange(500)) for _ in range(260)
    ]
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    edges_df = create_small_table(spark, edges, "left bigint, right bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        assert_rows_equal(
            connected_components(edges_df, "left", "right"),
            [
                (node, min(component), len(component))
                for node, component in components.items()
            ],
        )
