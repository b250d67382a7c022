import random

from courtform.llm.components import with_component_min


def test_component_min_handles_long_paths_stars_and_isolated_nodes(spark, tight):
    ids = random.Random(0).sample(range(-10_000, 10_000), 400)
    path = ids[:250]
    star = ids[250:390]
    isolated = ids[390:]
    edges = [
        *zip(path, path[1:]),
        *((node, star[0]) for node in star),
        (path[1], path[0]),
    ]
    nodes_df = spark.createDataFrame(
        [(node, -node) for node in ids], "node bigint, value bigint"
    )
    result_df = with_component_min(
        nodes_df, spark.createDataFrame(edges, "node bigint, other bigint")
    )

    components = [path, star, *([node] for node in isolated)]
    expected = {node: -max(component) for component in components for node in component}
    assert {row.node: row.smallest for row in result_df.collect()} == expected
