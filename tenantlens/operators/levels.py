"""Compute the topological level of each node in a dependency graph stored in a single row."""

from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def levels(dependencies: Column) -> Column:
    """Return each node's level, given an adjacency list of the node indices that it depends on.

    A node's level is 0 if it has no dependencies, and otherwise one more than their highest level.
    It is null in or downstream of a cycle. Built-in expressions would need one pass per level,
    whereas a topological sort is linear. The functions are nested so that they are pickled by value
    and run on executors that do not have this package installed.
    """

    def compute_levels(graph: list[list[int]]) -> list[int | None]:
        sorter = TopologicalSorter(dict(enumerate(graph)))
        with suppress(CycleError):
            sorter.prepare()
        node_levels = [None] * len(graph)
        while ready := sorter.get_ready():
            for node in ready:
                node_levels[node] = max(
                    (node_levels[dependency] + 1 for dependency in graph[node]),
                    default=0,
                )
            sorter.done(*ready)
        return node_levels

    @F.arrow_udf("array<int>")
    def compute_levels_udf(graphs: pa.Array) -> pa.Array:
        return pa.array(map(compute_levels, graphs.to_pylist()), pa.list_(pa.int32()))

    return compute_levels_udf(dependencies)
