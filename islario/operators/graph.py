"""Iterative graph operators on an edge table with integer node IDs. Each step is materialized to shared storage."""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from islario.runtime.scratch import MaterializedTable, materialize, new_scratch_folder


def symmetrize_edges(
    edges: DataFrame, node: str = "node", neighbour: str = "neighbour"
) -> DataFrame:
    """Return each edge, given by the first two columns, in both directions."""
    a, b = edges.columns[:2]
    directions = f"named_struct('a', {a}, 'b', {b}), named_struct('a', {b}, 'b', {a})"
    return edges.selectExpr(f"inline(array({directions})) AS ({node}, {neighbour})")


def _deduplicate_edges(edges: DataFrame) -> MaterializedTable:
    return materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
            parent[find_root(a)] = find_root(b)
    nodes = list(parent)
    yield pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "label": pa.array(map(find_root, nodes), pa.int64()),
        }
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``label`` for each ``node`` with a neighbour: the ID of its connected component's representative node.

    Each pass contracts every node into the member of its neighbourhood with the lowest hash, which shrinks the
    graph by a constant factor regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Once the remaining edges fit in one task, union-find completes the labelling.
    """
    remaining = _deduplicate_edges(edges.toDF("a", "b"))
    mappings = []
    while not remaining.fits_one_task:
        seed = len(mappings)
        min_hash_endpoint = f"IF(xxhash64({seed}, node) < xxhash64({seed}, neighbour), node, neighbour) AS lower"
        candidates = symmetrize_edges(remaining.frame).selectExpr(
            "node", min_hash_endpoint
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS host")
            )
        )
        mappings.append(mapping.frame)
        remapped = remaining.frame.join(mapping.frame.toDF("a", "host_a"), "a").join(
            mapping.frame.toDF("b", "host_b"), "b"
        )
        previous = remaining
        remaining = _deduplicate_edges(
            remapped.selectExpr("host_a AS a", "host_b AS b")
        )
        previous.release()

    labels = remaining.as_one_block().mapInArrow(_union_find, "node long, label long")
    for mapping in reversed(mappings):
        propagated = mapping.join(labels.toDF("host", "label"), "host", "left")
        labels = materialize(
            propagated.selectExpr("node", "coalesce(label, host) AS label")
        ).frame
    return labels


def impute_from_neighbours(
    nodes: DataFrame, edges: DataFrame, node: str, layer: str, value: str
) -> DataFrame:
    """Impute null values breadth-first, using the mean of the neighbours that have a value from earlier iterations.

    ``nodes`` has one row per node and layer, and ``edges`` lists each pair of neighbours once. Layers are imputed
    independently. ``wave`` is the iteration that filled a node: 0 for an observed value and null if unreachable.

    The edges into nodes with missing values are materialized once, and each iteration writes only the nodes it fills.
    """
    nodes = materialize(
        nodes.select(node, layer, value).toDF("node", "layer", "value")
    ).frame
    observed_df = nodes.filter("value IS NOT NULL").withColumn("wave", F.lit(0))
    missing_df = nodes.filter("value IS NULL").drop("value")
    incoming_edges = materialize(
        missing_df.join(symmetrize_edges(edges, "node", "source"), "node")
    ).frame

    scratch_dir = new_scratch_folder(nodes.sparkSession)
    frontier = observed_df
    frontiers = []
    for iteration in count(1):
        neighbour_values = incoming_edges.join(
            frontier.withColumnRenamed("node", "source"), ["source", "layer"]
        )
        means = neighbour_values.groupBy("node", "layer").agg(
            F.avg("value").alias("value"), F.lit(iteration).alias("wave")
        )
        # An already imputed neighbour of the frontier can only be in the current or the previous frontier.
        for visited in frontiers[-2:]:
            means = means.join(visited.frame, ["node", "layer"], "left_anti")
        frontiers.append(materialize(means, within=scratch_dir))
        if not frontiers[-1].rows:
            break
        frontier = frontiers[-1].frame

    imputed_df = nodes.sparkSession.read.schema(observed_df.schema).parquet(
        str(scratch_dir), recursiveFileLookup=True
    )
    return observed_df.unionByName(
        missing_df.join(imputed_df, ["node", "layer"], "left")
    ).toDF(node, layer, value, "wave")
