"""Cross-validate how well clusters generalise to held-out documents."""

from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    avg,
    broadcast,
    col,
    explode,
    expr,
    lit,
    when,
)

from termflock.functions.sparse import matrix_to_list_array
from termflock.functions.text import split_tokens
from termflock.operators.blocks import Block
from termflock.operators.features import tfidf_weighting
from termflock.operators.kmeans import Fit, kmeans
from termflock.operators.kmeans.routed_space import RoutedSpace
from termflock.operators.kmeans.tasks import Model
from termflock.operators.matrices import store_centres
from termflock.operators.routed_parts import Bundle
from termflock.operators.vectors import Vectors
from termflock.plans.checkpoints import scratch_table
from termflock.plans.layout import create_df_from_rows, map_concurrently

FOLD_SCHEMA = "fold int, n_held_out bigint, train_error double, held_out_error double, baseline_error double"


def cross_validate(docs: DataFrame, k: int, n_folds: int = 5) -> DataFrame:
    """Cross-validate TF-IDF k-means and return the mean squared distances for each fold.

    ``train_error`` and ``held_out_error`` use the nearest centre. ``baseline_error`` is the
    no-clustering baseline, measured from the held-out documents to the training mean.
    A document's fold is the first byte of the MD5 of ``fold:<doc_id>``, modulo ``n_folds``.
    """
    hash_sql = "int(conv(left(md5(concat('fold:', doc_id)), 2), 16, 10))"
    fold_sql = f"{hash_sql} % {n_folds} AS fold"
    folds_df = docs.selectExpr("doc_id", fold_sql, "text")
    fold_sizes = dict(folds_df.groupBy("fold").count().collect())
    # Compute per-fold document frequencies in one scan and reuse them for every fit's IDF.
    terms_df = folds_df.select(
        "fold", explode(array_distinct(split_tokens())).alias("feature")
    )
    doc_freqs_df = scratch_table(terms_df.groupBy("fold", "feature").count())

    def evaluate_fold(fold: int) -> tuple:
        is_train = col("fold") != fold
        n_held_out = fold_sizes.get(fold, 0)
        train_freqs_df = (
            doc_freqs_df.where(is_train)
            .groupBy("feature")
            .agg(F.sum("count").alias("df"))
        )
        weighting = tfidf_weighting(
            train_freqs_df, sum(fold_sizes.values()) - n_held_out
        )
        fit = kmeans(weighting.transform(folds_df.where(is_train)), k)
        centres = store_centres(_with_global_mean(fit, number=k))
        min_sq_dist = array_min(F.slice("sq_dists", 1, k))
        baseline_sq_dist = col("sq_dists")[k]
        metrics = [
            (is_train, min_sq_dist),
            (~is_train, min_sq_dist),
            (~is_train, baseline_sq_dist),
        ]
        with closing(
            RoutedSpace.pack(weighting.transform(folds_df), k + 1, centres)
        ) as space:
            scored_df = space.place(centres).map(
                _compute_distances, "doc_id bigint, sq_dists array<double>"
            )
            means = (avg(when(*metric)) for metric in metrics)
            return (
                fold,
                n_held_out,
                *scored_df.selectExpr(fold_sql, "sq_dists").agg(*means).first(),
            )

    spark = docs.sparkSession
    return create_df_from_rows(
        spark, map_concurrently(spark, evaluate_fold, range(n_folds)), FOLD_SCHEMA
    )


def _compute_distances(block: Block, model: Model, bundle: Bundle) -> dict:
    return {
        "doc_id": block.doc_ids,
        "sq_dists": matrix_to_list_array(model.sq_dists(block)),
    }


def _with_global_mean(fit: Fit, number: int) -> Vectors:
    """Return the fitted centres plus the mean of all training vectors as cluster ``number``."""
    centres = fit.centres()
    mean_expr = expr(f"sum(weight * size) / {fit.sizes().sum()} AS weight")
    mean_df = (
        centres.cells.join(broadcast(fit.totals()), "cluster")
        .groupBy("feature")
        .agg(mean_expr)
    )
    cluster_df = create_df_from_rows(mean_df.sparkSession, [(number,)], "cluster int")
    return centres.union(
        Vectors(cluster_df, mean_df.withColumn("cluster", lit(number)))
    )
