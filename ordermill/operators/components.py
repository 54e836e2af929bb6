"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes, maps every node to the first-ranked node in its neighbourhood, and
contracts the graph to the edges between those representatives. The first iteration ranks by id, which
resolves every star centred on its smallest node. Later iterations rank by a freshly seeded hash, which
removes a constant fraction of the nodes regardless of their ids, so even a long chain converges in a
logarithmic number of iterations. Neighbours are aggregated, never collected into lists, so there is no
limit on node degree.
"""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.lookup import Lookup
from ordermill.sources.scratch import materialize_with_metrics


def build_star_edges(df: DataFrame, node_column: str, group_column: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same ``group_column`` value.

    Each node is connected to the smallest node in its group, so a group of n nodes yields n - 1 edges.
    """
    groups = df.groupBy(group_column).agg(
        F.min(node_column).alias("b"), F.max(node_column).alias("greatest")
    )
    hubs = Lookup.computed(
        groups.where("b < greatest").drop("greatest"), [group_column]
    )
    return (
        hubs.join(df, "inner")
        .select(F.col(node_column).alias("a"), "b")
        .where("a != b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row for each node connected to another by the edges ``(a, b)``.

    Nodes are 64-bit integers. Two nodes share a ``component``, itself a node id, if and only if they are connected.
    """
    contractions = []
    for iteration in itertools.count():
        canonical_edges = edges.where("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.distinct(), count=F.count("*")
        )
        if not metrics["count"]:
            break
        contractions.append(Lookup.computed(_choose_groups(edges, iteration), ["node"]))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", contractions[-1]), "b", contractions[-1]
        )

    components = (contractions[0].table if contractions else edges).toDF(
        "member", "component"
    )
    for groups in contractions[1:]:
        components = _relabel_nodes(components, "component", groups)
    return components.selectExpr("member AS node", "component")


def _choose_groups(edges: DataFrame, iteration: int) -> DataFrame:
    def priority(column: str) -> Column:
        return F.xxhash64(column, F.lit(iteration)) if iteration else F.col(column)

    preferred = F.when(priority("a") <= priority("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), preferred.alias("offer")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", priority("offer")).alias("group")
    )


def _relabel_nodes(df: DataFrame, column: str, groups: Lookup) -> DataFrame:
    """Replace each node in ``column`` with its group id, leaving unmatched nodes unchanged."""
    joined = groups.join(df.withColumnRenamed(column, "node"))
    return joined.withColumn(column, F.coalesce("group", "node")).select(*df.columns)
