"""Group near-duplicate embeddings.

Identical vectors are deduplicated into one *point*. Sorted passes over random projections compare each point with
a bounded window of neighbours, and the verified pairs from all passes are unioned. When a window is saturated with
similar points it cannot capture all of their links, so those points are returned as a dense cluster whose links
are counted separately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    lit,
    size,
    when,
)

from footfall.llm.components import connected_components
from footfall.llm.projection_passes import SortedPasses
from footfall.llm.tasks import fingerprint, store
from footfall.llm.vector_clumps import find_links_in_clusters
from footfall.plans.joins import skew_aware_join


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.98,
    window: int = 16,
    tile_rows: int = 1024,
) -> DataFrame:
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row.

    Rows are linked if they have the same label and a double-precision cosine similarity of at least `min_cosine`.
    The passes are planned to find a pair at that threshold with probability `recall`. More similar pairs are more
    likely to be found, and identical vectors always are. `component_id` is the smallest id in the row's connected
    component, and `kept` is true when it equals the row's `vec_id`.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Rows with null or duplicate ids are counted
    normally, but a row with a null id is never kept. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    rows = vectors.select(
        col("vec_id").cast("long"),
        when(is_valid, fingerprint("label", "embedding")).alias("point"),
        fingerprint("label", size("embedding")).alias("space"),
        "embedding",
    )
    valid_rows = rows.filter(col("point").isNotNull())
    by_point = valid_rows.groupBy("point", "space")
    points = store(
        by_point.agg(first("embedding").alias("embedding"), count("*").alias("copies"))
    )

    links, clusters = SortedPasses(points, min_cosine, window, tile_rows).run(recall)
    all_links = _unclustered_links(
        links, points.select("point", "copies").join(clusters, "point", "left")
    )
    if not clusters.isEmpty():
        all_links = all_links.union(
            find_links_in_clusters(
                points.join(clusters, "point"), min_cosine, tile_rows
            )
        )
    all_links = store(all_links)

    components = connected_components(
        all_links.filter(col("point") != col("root")).select("point", "root")
    ).toDF("point", "component")
    degrees = all_links.groupBy("point").agg(F.sum("links").alias("links"))
    summary = points.join(degrees, "point", "left").join(components, "point", "left")
    summary = summary.select(
        "point",
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
        coalesce("component", "point").alias("component"),
    )
    assignments = store(
        skew_aware_join(valid_rows.select("vec_id", "point"), summary, ["point"]).drop(
            "point"
        )
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("vec_id").alias("component_id")
    )
    grouped_rows = skew_aware_join(assignments, component_ids, ["component"]).select(
        "vec_id", "n_links", "component_id"
    )
    invalid_rows = rows.filter(col("point").isNull()).select("vec_id", lit(0), "vec_id")
    return grouped_rows.union(invalid_rows).withColumn(
        "kept", coalesce(col("vec_id") == col("component_id"), lit(False))
    )


def _unclustered_links(links: DataFrame, points: DataFrame) -> DataFrame:
    """Return `(point, links, root)` for both endpoints of each link that is not within a single cluster.

    In the output, `root` is the opposite endpoint and `links` is that endpoint's number of copies.
    """
    for endpoint in "ab":
        links = links.join(
            points.toDF(endpoint, f"copies_{endpoint}", f"clump_{endpoint}"), endpoint
        )
    unclustered = links.filter("(clump_a = clump_b) IS NOT TRUE")
    return unclustered.selectExpr(
        "stack(2, a, copies_b, b, b, copies_a, a) AS (point, links, root)"
    )
