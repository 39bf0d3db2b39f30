"""Graph edges must be distributed across tasks even when they come from a single file."""

from pyspark.sql.functions import spark_partition_id

from shiftgauge.operators import components


def test_repartitions_edges_from_single_partition(spark, monkeypatch):
    lowest_neighbours = components._lowest_neighbours
    partition_sizes = []

    def record_partition_sizes(edges, seed):
        partition_sizes.extend(
            size for _, size in edges.groupBy(spark_partition_id()).count().collect()
        )
        return lowest_neighbours(edges, seed)

    monkeypatch.setattr(components, "EDGES_PER_TASK", 50, raising=False)
    monkeypatch.setattr(components, "_lowest_neighbours", record_partition_sizes)
    edges = spark.range(200, numPartitions=1).selectExpr(
        "2 * id AS a", "2 * id + 1 AS b"
    )
    labels = dict(components.connected_components(edges).collect())
    assert sum(partition_sizes) == 200 and max(partition_sizes) <= 50
    assert all(
        labels[2 * i] == labels[2 * i + 1] in (2 * i, 2 * i + 1) for i in range(200)
    )
