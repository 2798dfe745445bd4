"""Assign connected component ids to rows from the edges between their distinct values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tasks import Store
from starsift.operators.components import with_component
from starsift.operators.joins import lookup


def with_component_id(nodes: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each ``node``'s connected component.

    ``edges`` has two columns of node ids. Nodes have their own surrogate ids because row ids may
    be null or duplicated.
    """
    components = store(with_component(nodes, "node", edges, "root"))
    min_ids = components.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return lookup(components, min_ids, ["root"]).drop("root")
