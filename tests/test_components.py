"""Connected components against components known beforehand."""

from ledgerline.operators.components import connected_components


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (70, 70), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 80: 80, 90: 80, 70: 70}
