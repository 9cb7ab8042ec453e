"""Connected components by randomised contraction (after Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edge list (``a``, ``b``) with its ``component``.

    The label is one of the component's nodes. Nodes with only self-loops are excluded.

    A node's leader is the node with the lowest hash among itself and its neighbours. Each iteration
    merges every node into its leader's leader, until no edges remain. Hashing makes leader choice
    independent of graph topology, so each iteration processes a fraction of the previous one's
    data; a chain of 50,000 nodes takes about a dozen iterations.
    """
    contractions: list[DataFrame] = []
    edges = _deduplicate_edges(edges)
    while not edges.isEmpty():
        leaders = _choose_leaders(edges)
        contraction = materialise(_relabel(leaders, leaders, "component"))
        contractions.append(contraction)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, contraction, "a"), contraction, "b")
        )

    # Reverse order joins the smallest contractions first and the full node list only once.
    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        labels = _relabel(contraction, labels, "component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialise(canonical_edges.distinct())


def _choose_leaders(edges: DataFrame) -> DataFrame:
    hash_a, hash_b = F.xxhash64("a"), F.xxhash64("b")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(hash_a <= hash_b, F.col("a")).otherwise(F.col("b")).alias("leader"),
        F.least(hash_a, hash_b).alias("draw"),
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "draw").alias("component"))


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its label, leaving unlabelled nodes unchanged."""
    joined_df = lookup(df, labels.toDF(column, "_label"), [column], "left")
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")
