"""Connected components of graphs that need many rounds."""

from matchday.operators.graph import connected_components


def test_a_long_chain_is_one_component(spark):
    order = [(i * 331) % 300 for i in range(300)]
    edges = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (None, 3)], "src long, dst long")
    found = connected_components(spark.createDataFrame([(1000,), (None,)], "id long"), edges).collect()
    assert {(r["id"], r["component"], r["size"]) for r in found} == {
        *((i, 0, 300) for i in range(300)), (900, 900, 2), (901, 900, 2), (1000, 1000, 1)
    }
