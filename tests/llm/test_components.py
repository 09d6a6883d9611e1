import random

from termflock.llm import components
from termflock.plans.layout import create_df_from_rows
from tests.llm.brute_force import connected_components


def test_finds_chain_and_star_components_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(components, "EDGES_IN_MEMORY", 40)
    chain = random.Random(0).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((399, leaf) for leaf in range(200, 399)),
        (150, 150),
    ]
    actual_df = components.connected_components(
        create_df_from_rows(spark, edges * 2, "a long, b long")
    )
    roots = enumerate(connected_components(range(400), edges))
    assert sorted(actual_df.collect()) == [
        (node, root) for node, root in roots if node != root
    ]
