"""Compute Euclidean distances between sparse vectors and centres by joining on shared features.

``|x - c|^2 = |x|^2 + |c|^2 - 2 dot(x, c)``, and only features present on both sides contribute to
the dot product. Neither side has to fit in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from termflock.functions.numeric import TIE_TOLERANCE
from termflock.operators.vectors import Vectors
from termflock.plans.joins import Lookup
from termflock.plans.layout import union_all

# Number of centres compared at a time, each as one column of a generated aggregation.
PANEL_WIDTH = 32

SQ_DIST = "greatest(sq_norm + centre_sq_norm - 2 * dot, 0) AS sq_dist"


def centre_norms(centres: Vectors) -> Lookup:
    """Return a lookup of each centre's squared L2 norm, as ``centre_sq_norm``."""
    keys = [*centres.segment, "cluster"]
    norms = centres.sums(centre_sq_norm="weight * weight")
    return Lookup(norms.select(*keys, "centre_sq_norm"), *keys)


def _panel_dot_products(
    vectors: Vectors, centres: Vectors, cluster_ids: list[int]
) -> DataFrame:
    join_keys = [*centres.segment, "feature"]
    pivot_columns = {
        f"lane_{position}": cluster for position, cluster in enumerate(cluster_ids)
    }
    weights = [
        expr(f"sum(IF(cluster = {c}, weight, 0)) AS {name}")
        for name, c in pivot_columns.items()
    ]
    panel_cells = centres.cells.where(
        f"cluster BETWEEN {cluster_ids[0]} AND {cluster_ids[-1]}"
    )
    joined = vectors.join_cells(
        Lookup(panel_cells.groupBy(*join_keys).agg(*weights), *join_keys), "left"
    )
    sums = Vectors(vectors.rows, joined).sums(
        sq_norm="weight * weight",
        **{name: f"weight * {name}" for name in pivot_columns},
    )
    dots_sql = ", ".join(
        f"struct({c} AS cluster, {name} AS dot)" for name, c in pivot_columns.items()
    )
    return sums.selectExpr(*vectors.keys, "sq_norm", f"inline(array({dots_sql}))")


def distances(vectors: Vectors, centres: Vectors) -> DataFrame:
    """Return one row per vector and ``cluster`` with ``sq_dist``, ``dot`` and squared norms."""
    centres = centres.store()
    cluster_ids = centres.rows.selectExpr("sort_array(collect_set(cluster))").first()[
        0
    ] or [0]
    panels = [
        cluster_ids[i : i + PANEL_WIDTH]
        for i in range(0, len(cluster_ids), PANEL_WIDTH)
    ]
    dot_products = union_all(
        _panel_dot_products(vectors, centres, panel) for panel in panels
    )
    return centre_norms(centres).join(dot_products).selectExpr("*", SQ_DIST)


def assign(vectors: Vectors, centres: Vectors, by_dot: bool = False) -> DataFrame:
    """Assign each vector to its nearest ``cluster``, adding ``sq_dist`` and ``dot``.

    With ``by_dot``, use the largest dot product instead of the smallest distance. Ties go to the
    lowest cluster id. All three columns are null if there are no centres.
    """
    keys = vectors.keys
    centres = centres.store()
    if centres.rows.isEmpty():
        null_columns = (
            "int(NULL) AS cluster",
            "double(NULL) AS sq_dist",
            "double(NULL) AS dot",
        )
        return vectors.rows.selectExpr("*", *null_columns)
    score_sql = "-dot" if by_dot else "sq_dist"
    best_score_sql = f"min({score_sql}) OVER (PARTITION BY {', '.join(keys)}) AS best"
    return (
        distances(vectors, centres)
        .selectExpr("*", best_score_sql)
        .where(f"{score_sql} <= best + {TIE_TOLERANCE}D * (sq_norm + centre_sq_norm)")
        .groupBy(*keys)
        .agg(
            expr("min(cluster) AS cluster"),
            expr("min_by(sq_dist, cluster) AS sq_dist"),
            expr("min_by(dot, cluster) AS dot"),
        )
    )


def residuals(members: Vectors, centres: Vectors) -> DataFrame:
    """Return each member's ``sq_dist`` to its assigned centre, even if another is nearer."""
    centres = centres.store()
    join_keys = [*centres.segment, "cluster", "feature"]
    weights = Lookup(
        centres.cells.selectExpr(*join_keys, "weight AS centre_weight"), *join_keys
    )
    sums = Vectors(members.rows, members.join_cells(weights, "left")).sums(
        sq_norm="weight * weight", dot="weight * centre_weight"
    )
    return centre_norms(centres).join(sums).selectExpr(*members.keys, SQ_DIST)
