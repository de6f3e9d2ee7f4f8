from tillroll.functions.graph import connected_components


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 300)]
    edges = spark.createDataFrame([*chain, *star, (5, 5), (-3, 7), (None, 1)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: -3 for i in (-3, 7, *range(200, 300))} | {5: 5}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
