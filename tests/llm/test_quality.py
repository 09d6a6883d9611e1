import random

import pytest

from termflock.llm.quality import QualityModel
from termflock.plans.layout import create_df_from_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    junk,
    prose,
    with_colliding_columns,
)

RNG = random.Random(0)
ROWS = [(n, (prose if n % 3 else junk)(RNG, RNG.randint(20, 120))) for n in range(400)]
LABELS = [(n, int(n % 3 > 0)) for n in range(300)]


def fit(spark, docs, labels, **options):
    return QualityModel.fit(
        docs, create_df_from_rows(spark, labels, "doc_id long, quality int"), **options
    )


def scores(model, docs):
    return [score for (score,) in docs.select(model.score()).collect()]


def test_saved_model_classifies_held_out_documents(spark, tmp_path):
    docs = with_colliding_columns(make_documents(spark, ROWS))
    fit(spark, docs, LABELS, max_rows=200).save(spark, f"{tmp_path}/model.json")
    filtered_df = QualityModel.load(spark, f"{tmp_path}/model.json").keep_good(
        docs, 0.5
    )
    assert filtered_df.columns == docs.columns
    held_out = filtered_df.where("doc_id >= 300").collect()
    assert (
        len({row.doc_id for row in held_out} ^ {n for n in range(300, 400) if n % 3})
        <= 3
    )
    assert_colliding_columns_preserved(held_out)


def test_partitioning_duplicates_and_nulls_do_not_change_model(spark):
    docs = make_documents(spark, ROWS)
    dirty_docs = make_documents(
        spark, [*ROWS[::-1], *ROWS[:50], (None, "x")]
    ).repartition(5)
    labels = [*LABELS, *LABELS[:50], (None, 0), (301, None), (302, 7), (9999, 0)]
    expected = scores(fit(spark, docs, LABELS, max_rows=200), docs)
    assert scores(fit(spark, dirty_docs, labels, max_rows=200), docs) == expected


def test_scores_edge_case_texts_without_truncation(spark):
    model = fit(spark, make_documents(spark, [*ROWS, (400, None)]), [*LABELS, (400, 0)])
    clean_text = ROWS[1][1]
    texts = [None, "", clean_text, clean_text + " BUY!! $$$ |" * 100_000]
    null_score, empty_score, clean_score, spam_score = scores(
        model, make_documents(spark, enumerate(texts))
    )
    assert 0 <= null_score == empty_score <= 1 and spam_score < 0.5 < clean_score


@pytest.mark.parametrize(
    "labels, least, most", [([], 0.5, 0.5), (LABELS[1::3], 0.9, 1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, least, most):
    docs = make_documents(spark, ROWS)
    assert all(
        least <= score <= most for score in scores(fit(spark, docs, labels), docs)
    )
