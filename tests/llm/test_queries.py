import hashlib
import re
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termflock.llm import queries
from termflock.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import read_rows, write_edge_case_corpus

QUERIES_WITH_SQL = {
    "embedding_duplicates": queries.EMBEDDING_DUPLICATES_SQL,
    "near_duplicate_groups": queries.NEAR_DUPLICATE_GROUPS_SQL,
    "benchmark_overlap": queries.BENCHMARK_OVERLAP_SQL,
    "deduplicated_lines": queries.DEDUPLICATED_LINES_SQL,
}
QUERIES_WITHOUT_SQL = [
    "balanced_shards",
    "page_languages",
    "archived_pages",
    "quality_scores",
    "source_mix",
    "personal_data_spans",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, odd_corpus, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{odd_corpus}/{table}.parquet").create_view(table)
        expected = conn.sql(QUERIES_WITH_SQL[name])
        actual_df = getattr(queries, name)(spark, odd_corpus)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())


@pytest.mark.parametrize("name", [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


def test_balanced_shards(spark, odd_corpus):
    actual = queries.balanced_shards(spark, odd_corpus).collect()
    docs = read_rows(odd_corpus, "documents")
    texts = {doc["doc_id"]: (doc["text"] or "").encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert {row.shard for row in actual} == set(range(16))


def test_page_languages(spark, odd_corpus):
    actual = {
        row.page_id: row.lang
        for row in queries.page_languages(spark, odd_corpus).collect()
    }
    assert actual.keys() == {page["page_id"] for page in read_rows(odd_corpus, "pages")}
    source_docs = read_rows(odd_corpus, "documents")[:40]
    assert all(actual[doc["doc_id"]] == doc["lang"] for doc in source_docs)


def test_archived_pages(spark, odd_corpus):
    rows = read_rows(odd_corpus, "pages")
    pages = {page["page_id"]: (page["html"] or "").encode() for page in rows}
    max_ids = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = [
        (page_id, len(payload), brute_force.digest(payload))
        + (
            ("response", None)
            if max_ids[payload] == page_id
            else ("revisit", max_ids[payload])
        )
        for page_id, payload in pages.items()
    ]
    actual = queries.archived_pages(spark, odd_corpus).collect()
    assert_same_rows([row[:5] for row in actual], expected)
    assert max(row.n_segments for row in actual) > 1


def test_quality_scores_exclude_held_out_fold_from_training(
    spark, odd_corpus, tmp_path
):
    actual = sorted(queries.quality_scores(spark, odd_corpus).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    predicted = {row.doc_id: row.predicted for row in actual if row.held_out}
    labels = pq.read_table(f"{write_edge_case_corpus(tmp_path)}/labels.parquet")
    rows = labels.to_pylist()
    held_out = [
        row for row in rows if row["doc_id"] in predicted and row["quality"] is not None
    ]
    n_correct = sum(predicted[row["doc_id"]] == row["quality"] for row in held_out)
    assert n_correct >= 0.85 * len(held_out)
    for row in held_out:
        row["quality"] = 1 - row["quality"]
    pq.write_table(
        pa.Table.from_pylist(rows, labels.schema), tmp_path / "labels.parquet"
    )
    assert sorted(queries.quality_scores(spark, str(tmp_path)).collect()) == actual


def test_source_mix(spark, odd_corpus):
    docs = read_rows(odd_corpus, "documents")
    totals = Counter()
    for doc in docs:
        doc["size"] = len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        totals[doc["source"]] += doc["size"]
    targets = brute_force.compute_source_targets(
        totals, {"Books": 3, "web": 1, "é": 2, None: 3}, 1.5, 2
    )
    expected = [
        (d["doc_id"], d["size"], totals[d["source"]], targets[d["source"]])
        for d in docs
    ]
    actual = queries.source_mix(spark, odd_corpus).collect()
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)


def test_personal_data_spans(spark, odd_corpus):
    actual = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, odd_corpus).collect()
    }
    for doc in read_rows(odd_corpus, "documents"):
        spans, row = brute_force.seed_spans(doc["text"]), actual.pop(doc["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = Counter(kind for kind, _, _ in spans)
        assert row[1:5] == tuple(
            counts[kind] for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not actual
