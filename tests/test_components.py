"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

from probescope.operators.components import connected_components


def components_of(links):
    group = {}
    for a, b in links:
        if a is None or b is None:
            continue
        merged = group.get(a, {a}) | group.get(b, {b})
        group.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in group.items()}


def found(spark, links):
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_random_links_chain_and_hub(spark):
    picks = random.Random(7)
    links = [(picks.randrange(300), picks.randrange(300)) for _ in range(220)]
    links += [(1000 + i, 1001 + i) for i in range(60)]  # a long chain
    links += [(5000, 5001 + i) for i in range(200)]  # a node with very many links
    links += [(7, 7), (900, 900), (None, 3), (4, None), (1, 2), (2, 1), (1, 2)]
    assert found(spark, links) == components_of(links)


def test_no_links(spark):
    assert found(spark, []) == {}
