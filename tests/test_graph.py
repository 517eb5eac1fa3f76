import random

import pytest

from reelmill.operators import graph
from tests import exact
from tests.building import make_df, values


def test_connected_components_with_long_chain_hub_and_random_edges(spark, fragmented):
    rng = random.Random(1)
    nodes = rng.sample([f"n{index:03d}é" for index in range(400)], 400)
    edges = list(zip(nodes[:150], nodes[1:151]))
    edges += [(nodes[151], spoke) for spoke in nodes[152:280]]
    edges += [tuple(rng.choices(nodes[280:], k=2)) for _ in range(70)]
    components_df = graph.connected_components(
        make_df(spark, "node string, parent string", edges * 2)
    )
    expected = exact.find_connected_components(nodes, edges)
    assert values(components_df, "node", "parent") == sorted(
        p for p in expected.items() if p[0] != p[1]
    )


@pytest.mark.parametrize("broadcast_links", [0, 1000])
def test_page_rank_with_cycles_hub_and_dangling_nodes(
    spark, monkeypatch, broadcast_links
):
    monkeypatch.setattr("reelmill.operators.rows.BROADCAST_ROWS", broadcast_links)
    rng, nodes = random.Random(2), list(range(60))
    edges = {(0, 1), (1, 0), *((2 + n, 2 + (n + 1) % 5) for n in range(5))}
    edges |= {(source, 7) for source in range(8, 30)}
    edges |= {
        (a, b)
        for _ in range(50)
        if (a := rng.randrange(8, 50)) != (b := rng.randrange(55))
    }
    ranks_df = graph.page_rank(
        make_df(spark, "node int", [(node,) for node in nodes]),
        make_df(spark, "source int, target int", list(edges)),
    )
    expected = exact.page_rank(nodes, edges)
    assert dict(values(ranks_df, "node", "influence")) == pytest.approx(
        expected, rel=1e-7
    )
