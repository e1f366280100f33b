"""Connected components, computed locally within a task or across a whole table."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tillhouse.plans.components import connected_components
from tillhouse.plans.lineage import materialize
from tillhouse.plans.skew import skew_join


class UnionFind:
    """Union-find over a task's nodes, addressed by index. Reduces a dense component to one output edge per node."""

    def __init__(self, nodes: np.ndarray):
        self._nodes = nodes
        self.roots = nodes.copy()

    def is_joined(self, index: int, other_indices: np.ndarray) -> bool:
        """Return whether all ``other_indices`` are already in the same component as ``index``."""
        return bool((self.roots[other_indices] == self.roots[index]).all())

    def join(self, index: int, other_indices: np.ndarray) -> None:
        """Merge the components of ``other_indices`` into the component of ``index``."""
        if not self.is_joined(index, other_indices):
            self.roots[np.isin(self.roots, self.roots[other_indices])] = self.roots[
                index
            ]

    def edges(self) -> pa.Table:
        """Return a ``(node, other)`` edge from each non-root node to the root of its component."""
        is_non_root = self.roots != self._nodes
        return pa.table(
            {"node": self._nodes[is_non_root], "other": self.roots[is_non_root]}
        )


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace ``node`` and ``first_id`` with ``group`` and ``component_id``.

    ``group`` is a representative node of the component, and ``component_id`` is the component's minimum ``first_id``.
    """
    joined = nodes.join(connected_components(edges), "node", "left")
    members = materialize(
        joined.withColumn("group", coalesce("component", "node")).drop(
            "node", "component"
        )
    )
    component_ids = members.groupBy("group").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(members, component_ids, ["group"]).drop("first_id")
