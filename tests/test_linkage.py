from cdclake.operators.linkage import connected_components, connected_groups


def test_long_chain_and_hub_settle(spark):
    chain = [(i, i + 1) for i in range(300)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    edges = spark.createDataFrame([*chain, *hub, (5, 5), (7, None)], "a long, b long")
    found = {}
    for row in connected_components(edges).collect():
        found.setdefault(row["component"], set()).add(row["node"])
    assert sorted(map(sorted, found.values())) == [list(range(301)), list(range(1000, 1200))]


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_groups_are_named_after_their_smallest_record(spark):
    links = spark.createDataFrame([(3, "x"), (1, "x"), (1, "y"), (9, "y"), (4, "z")], "node long, token string")
    rows = {tuple(r) for r in connected_groups(links).collect()}
    assert rows == {(1, 1, 3), (3, 1, 3), (9, 1, 3), (4, 4, 1)}
