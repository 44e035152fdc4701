"""Join-based graph algorithms. Iterations are materialized to keep plans short and restartable."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    try_multiply,
    try_sum,
    when,
)

from quarterline.operators.joins import lookup_join
from quarterline.sources.files import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(col("high").alias("via")).agg(
        F.min("low").alias("least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("low", "via"), min_neighbours, ["via"], ["high"], "left"
    )
    return joined.select(
        "high",
        coalesce("least", "via").alias("low"),
        col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    needs_relink = col("low") != col("least")
    return lookup_join(edges, min_neighbours, ["high"], ["low"]).select(
        when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        (needs_relink | col("moved")).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the minimum node in its connected component, given
    edges (`high`, `low`) with high > low.

    Uses the large-star/small-star algorithm of Kiveris et al. (2014). The iteration count is
    logarithmic in the length of the longest path, the edge count never exceeds the input's, and
    each node's neighbours are aggregated rather than collected.
    """
    edges = materialize(edges.select("high", "low").distinct())
    changed = True
    while changed:
        observation = Observation()
        relinked = _small_star(_large_star(edges))
        deduplicated = relinked.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges = materialize(
            deduplicated.observe(observation, count_if("moved").alias("n")).drop(
                "moved"
            )
        )
        changed = observation.get["n"] > 0
    node = explode(array("high", "low")).alias("node")
    return edges.select(node, col("low").alias("root")).distinct()


def compute_leaf_weights(edges: DataFrame) -> DataFrame:
    """Flatten weighted (`parent`, `term`, `weight`) edges so that every term is a leaf.

    A leaf's weight is the sum, over all paths to it, of the product of the path's weights. Each
    iteration self-joins the current expansions, doubling the depth reached.
    Parents that can reach a cycle are excluded. Every iteration resolves at least one acyclic
    parent while any remain, so an iteration with no progress means only cyclic parents are left.
    """
    parents = edges.select(
        col("parent").alias("term"), lit(True).alias("open")
    ).distinct()
    terms = edges.join(parents, "term", "left").select(
        "parent",
        "term",
        col("weight").cast("decimal(38,0)"),
        col("open").isNotNull().alias("open"),
    )
    terms = materialize(terms)
    prev_n_unresolved = None
    while True:
        unresolved = terms.filter("open").select("parent").distinct()
        n_unresolved = unresolved.count()
        if n_unresolved == 0:
            return terms.drop("open")
        if n_unresolved == prev_n_unresolved:
            return terms.join(unresolved, "parent", "left_anti").drop("open")
        terms = materialize(_expand_terms(terms))
        prev_n_unresolved = n_unresolved


def _expand_terms(terms: DataFrame) -> DataFrame:
    """Replace each non-leaf term with its child terms."""
    expansions = terms.select(
        col("parent").alias("term"), struct("term", "weight", "open").alias("inner")
    )
    child = col("inner")
    expanded = terms.join(expansions, "term", "left").select(
        "parent",
        coalesce(child["term"], "term").alias("term"),
        when(col("open"), try_multiply("weight", child["weight"]))
        .otherwise(col("weight"))
        .alias("weight"),
        coalesce(child["open"], "open").alias("open"),
    )
    no_null_weights = count("weight") == count("*")
    return expanded.groupBy("parent", "term", "open").agg(
        when(no_null_weights, try_sum("weight")).alias("weight")
    )
