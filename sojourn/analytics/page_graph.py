"""Graph analysis of the page transitions observed in sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    posexplode_outer,
    when,
)

from sojourn.analytics.navigation import session_paths
from sojourn.operators import graphs
from sojourn.runtime import materialise


def navigation_graph(collection: DataFrame) -> DataFrame:
    """Build and materialise the edge list ``(source, target, weight, entries)``.

    Edges between different pages are weighted by transition count. Each page also has a self-loop
    of weight 0, whose ``entries`` counts the paths that start on that page.
    """
    target = col("target")
    previous_url = get("path", col("index") - 1)
    sources = when(previous_url != target, array(target, previous_url)).otherwise(
        array(target)
    )
    return materialise(
        session_paths(collection)
        .select("path", posexplode_outer("path").alias("index", "target"))
        .filter(target.isNotNull())
        .withColumn("source", explode(sources))
        .groupBy("source", "target")
        .agg(
            count_if(col("source") != target).alias("weight"),
            count_if(col("index") == 0).alias("entries"),
        )
    )


def page_rank(
    collection: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each page's weighted PageRank and in-degree (excluding self-loops)."""
    graph = navigation_graph(collection)
    in_links = graph.groupBy(col("target").alias("url")).agg(
        (count("*") - 1).alias("in_links")
    )
    scores = graphs.page_rank(graph, damping, iterations).withColumnRenamed(
        "node", "url"
    )
    return scores.join(in_links, "url")


def click_depth(collection: DataFrame) -> DataFrame:
    """Compute the minimum clicks from the top entry page to each page, or null if unreachable."""
    graph = navigation_graph(collection)
    is_self_loop = col("source") == col("target")
    pages = graph.filter(is_self_loop).withColumnRenamed("target", "node")
    root = pages.orderBy(desc("entries"), "node").limit(1)
    return (
        pages.select("node")
        .join(
            graphs.breadth_first_search(graph.filter(~is_self_loop), root),
            "node",
            "left",
        )
        .toDF("url", "click_depth", "reached_from")
    )
