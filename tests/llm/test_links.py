"""Tests that connected component roots do not depend on the in-memory edge limit."""

import random

import pytest

from footfall.llm import links
from tests.compare import assert_rows_equal, make_df


@pytest.mark.parametrize("at_once", [10, 1000])
def test_components_spanning_partitions_resolve_to_min_id(spark, monkeypatch, at_once):
    monkeypatch.setattr(links, "LINKS_AT_ONCE", at_once)
    nodes = random.Random(1).sample(range(30), 30)
    edges = [*zip(nodes, nodes[1:]), (41, 40), (41, 40), (50, 50), (None, 60)]
    roots_df = links.find_component_roots(
        make_df(spark, edges, "one long, other long").repartition(4)
    )
    assert_rows_equal(roots_df, [*((node, 0) for node in range(1, 30)), (41, 40)])
