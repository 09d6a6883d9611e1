from collections import Counter

import pytest

import corpus_pipeline
from termflock.llm.tables import read_table
from termflock.plans.checkpoints import scratch_table
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    read_rows,
    with_colliding_columns,
)


def test_pipeline_applies_all_stages(spark, odd_corpus):
    result = corpus_pipeline.run(spark, odd_corpus).collect()
    copy_counts = Counter((row.doc_id, row.text) for row in result)
    assert set(copy_counts.values()) == {1, 2}
    assert copy_counts.keys() <= {
        (d["doc_id"], d["text"]) for d in read_rows(odd_corpus, "documents")
    }
    labels = {row["doc_id"]: row["quality"] for row in read_rows(odd_corpus, "labels")}
    label_counts = Counter(labels.get(doc_id) for doc_id, _ in copy_counts)
    assert label_counts[0] <= 2 and label_counts[1] >= 50
    assert all(
        doc_id == root_id
        for doc_id, _, root_id in brute_force.jaccard_groups(copy_counts, 5, 0.8)
    )
    items = [item.values() for item in read_rows(odd_corpus, "benchmark")]
    assert not any(
        hit for _, _, hit, _ in brute_force.find_overlaps(copy_counts, items, 10)
    )
    assert len({(row.shard, row.slot) for row in result}) == len(result)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_handle_null_rows_duplicates_and_extra_columns(
    spark, odd_corpus, name, stage
):
    docs = read_table(spark, odd_corpus, "documents")
    null_df = spark.range(2).selectExpr(*["NULL"] * len(docs.columns))
    docs = scratch_table(with_colliding_columns(docs.union(docs).union(null_df)))
    result = stage(spark, docs, odd_corpus)
    assert result.columns == docs.columns + ["shard", "slot"] * (name == "sharding")
    rows = result.collect()
    assert_colliding_columns_preserved(rows)
    assert {row[:5] for row in rows} <= {row[:5] for row in docs.collect()}
    copy_counts = Counter(
        row.doc_id for row in rows if (row.text or "").strip()
    ).values()
    assert set(copy_counts) == {"jaccard_join": {1}, "source_mixing": {2, 4}}.get(
        name, {2}
    )
