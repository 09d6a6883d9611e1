"""Tiny test corpora whose expected results can be computed by hand."""

from termflock.operators.vectors import Vectors
from termflock.plans.layout import create_df_from_rows

# Document 2 is a duplicate of document 0, and every document contains "good".
SIX_TEXTS = [
    "pizza pizza good",
    "pizza good",
    "pizza pizza good",
    "car tire good",
    "car car tire good",
    "car good",
]


def make_documents(spark, texts):
    return create_df_from_rows(spark, enumerate(texts), "doc_id bigint, text string")


def members(spark, labelled_texts):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(labelled_texts)]
    return create_df_from_rows(spark, rows, "doc_id bigint, cluster int, text string")


def centres(spark, weights_by_cluster):
    cells = [
        (c, *cell)
        for c, weights in weights_by_cluster.items()
        for cell in weights.items()
    ]
    return Vectors(
        create_df_from_rows(spark, zip(weights_by_cluster), "cluster int"),
        create_df_from_rows(spark, cells, "cluster int, feature string, weight double"),
    )


def collect_labels(assignments):
    """Collect the cluster labels, ordered by document id."""
    return [
        cluster
        for _, cluster in sorted(assignments.select("doc_id", "cluster").collect())
    ]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
