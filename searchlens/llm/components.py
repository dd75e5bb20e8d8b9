"""Assign rows to the connected components of an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators.graph import connected_components


def find_component_roots(edges: DataFrame, key: str) -> DataFrame:
    """Map each id in a two-column edge list to its root, the smallest id in its component. Roots get no row."""
    return connected_components(edges.toDF("source", "target")).toDF(
        key, "component_id"
    )


def with_component(df: DataFrame, roots: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` from ``roots``, defaulting to the row's own id."""
    return df.join(roots, key, "left").withColumn(
        "component_id", F.coalesce("component_id", key)
    )
