"""Connected components of a graph stored as a DataFrame of edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    when,
)

from daylume.operators.skew import salted_join
from daylume.workspace import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given edges ``a``, ``b``, label each ``node`` with the minimum node of its ``component``. Roots are omitted.

    Each edge is stored as a link from its larger node to its smaller one, and links are repointed to smaller nodes
    until each component is a star (based on Kiveris et al., "Connected Components in MapReduce and Beyond"). Path
    lengths halve with each iteration and the number of links never grows. Joins on high-degree nodes are salted, so
    no task holds a whole component. Each iteration is materialized to shared storage, so losing an executor costs at
    most one iteration.
    """
    links_df = edges_df.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("child"), least("a", "b").alias("parent")
    )
    while True:
        links_df = materialize(links_df.distinct(), "links")
        unconverged_df = materialize(_find_unconverged_nodes(links_df), "unsettled")
        if unconverged_df.isEmpty():
            return links_df.select(
                col("child").alias("node"), col("parent").alias("component")
            )
        links_df = _compress_paths(
            _merge_parents(links_df, unconverged_df), unconverged_df
        )


def _find_unconverged_nodes(links_df: DataFrame) -> DataFrame:
    """Return nodes that have a parent and another link (impossible in a star), with the minimum parent as ``least``."""
    endpoints_df = links_df.select(
        explode(array("child", "parent")).alias("node"), "parent"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.min("parent").alias("least"), count("*").alias("links"))
        .filter((col("least") < col("node")) & (col("links") > 1))
    )


def _merge_parents(links_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Keep each child's link to its minimum parent, and make its other parents children of that node."""
    return _with_min_parent(links_df, unconverged_df, "child", "parent").select(
        when(col("parent") > col("least"), col("parent"))
        .otherwise(col("child"))
        .alias("child"),
        coalesce("least", "parent").alias("parent"),
    )


def _compress_paths(links_df: DataFrame, unconverged_df: DataFrame) -> DataFrame:
    """Repoint each link to its parent's minimum parent."""
    return _with_min_parent(links_df, unconverged_df, "parent", "child").select(
        "child", coalesce("least", "parent").alias("parent")
    )


def _with_min_parent(
    links_df: DataFrame, unconverged_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    return salted_join(
        links_df,
        unconverged_df.withColumnRenamed("node", join_key),
        [join_key],
        "links",
        salt_by,
        "left",
    )
