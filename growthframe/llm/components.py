"""Connected components of any graph, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import find_component_roots
from growthframe.llm.scratch import Materializer
from growthframe.operators.joins import null_safe_join

LINKS = "node long, root long"
BATCHES_PER_FOREST = 100


def build_star_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Build a minimal edge set with the same components by linking each node to its component's smallest node."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_component_roots(indices[: len(left)], indices[len(left) :], len(nodes))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_FOREST)):
        yield build_star_forest(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined_df = null_safe_join(
        edges, _min_root_per_node(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        null_safe_join(edges, _min_root_per_node(edges), ["node"])
        .select(node.alias("node"), F.col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    is_invalid_leaf = (F.max("is_leaf") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_invalid_leaf.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no output row."""
    edges = materializer(
        edges.select("node", "root").distinct().mapInArrow(_contract, LINKS)
    )
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges


def with_root(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``root``, defaulting to the node itself if it is not connected to a smaller node."""
    return nodes.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def with_component_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Replace ``first_id`` with ``component_id``, the minimum ``first_id`` in the node's component."""
    rooted_df = with_root(nodes, components)
    component_ids = rooted_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return null_safe_join(rooted_df, component_ids, ["root"]).drop("root", "first_id")
