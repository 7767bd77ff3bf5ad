"""Groups of linked rows: found inside one block with numpy, and joined over all blocks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.operators.components import connected_components


def roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The root of each node in a forest of parent positions; paths get shorter on the way."""
    top = parent[nodes]
    while True:
        above = parent[top]
        if (above == top).all():
            parent[nodes] = top
            return top
        top = above


def link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of each pair (a, b); the smaller position becomes the root."""
    while len(a):
        a, b = roots(parent, a), roots(parent, b)
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def smallest_member(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id) for every row of ``nodes`` (node, low): the smallest ``low`` that is reachable by links.

    Nodes without links stand alone. ``low`` may be null; nulls are passed over.
    """
    groups = connected_components(links)
    linked = nodes.join(groups, "node")
    names = linked.groupBy("component").agg(F.min("low").alias("component_id"))
    found = groups.join(names, "component").select("node", "component_id")
    return nodes.join(found, "node", "left").select("node", F.coalesce("component_id", "low").alias("component_id"))
