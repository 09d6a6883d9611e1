import json
import re
from collections import defaultdict

import pytest

from termflock.queries import reports
from termflock.sources.models import Model
from tests import brute_force as bf
from tests.comparing import assert_same_rows


def read_stored_report(report_dir):
    [file] = report_dir.glob("part-*.json")
    return json.loads(file.read_text(encoding="utf-8"))


def expected_entries(vectors):
    points = bf.Points(vectors)
    run = points.kmeans(5)
    return [
        (cluster_id, "K-Means", size, error, run.wssse, terms)
        for cluster_id, (size, error, terms) in enumerate(run.described(points), 1)
    ]


@pytest.fixture(scope="module")
def lines(warehouse):
    return bf.file_lines(warehouse.table("review_files"))


def test_word_count_report(warehouse, lines, tmp_path):
    expected = expected_entries(bf.counts(lines))
    assert_same_rows(
        warehouse.run(reports.word_count_kmeans_report, output=tmp_path), expected
    )

    report = read_stored_report(tmp_path / "report")
    assert list(report) == ["algorithm", "WSSSE", "clusters"]
    assert isinstance(report["WSSSE"], str)
    assert [list(entry) for entry in report["clusters"]] == [
        ["id", "size", "error", "terms"]
    ] * 5
    assert [entry["id"] for entry in report["clusters"]] == [1, 2, 3, 4, 5]


def test_tfidf_report(warehouse, lines):
    expected = expected_entries(bf.tfidf(bf.counts(lines)))
    assert_same_rows(warehouse.run(reports.tfidf_kmeans_report), expected)


def test_error_share_report(warehouse, lines):
    expected = [list(entry) for entry in expected_entries(bf.tfidf(bf.counts(lines)))]
    for entry in expected:
        entry[2] = int(entry[3] * 1000 / entry[4]) if entry[3] else 1
    max(expected, key=lambda entry: entry[3])[2] += 1000 - sum(
        entry[2] for entry in expected
    )
    assert_same_rows(warehouse.run(reports.error_share_kmeans_report), expected)


def test_distinct_hashed_report(warehouse, lines):
    points = bf.Points(bf.hashed_tfidf(lines))
    run = bf.run_lloyd(points.matrix, points.kmeans(8, seed=42).centres, max_passes=1)
    distinct_ids = {
        tuple(bf.tokenize(text)): key for key, text in lines.items()
    }.values()
    expected = []
    for cluster in range(8):
        keys = [key for key in distinct_ids if run.labels[key] == cluster]
        terms = bf.top_by_count(lines[key] for key in keys)
        error = run.scores[keys].sum()
        expected.append((cluster + 1, "K-Means", len(keys), error, run.wssse, terms))
    assert_same_rows(warehouse.run(reports.distinct_hashed_kmeans_report), expected)


def test_document_table_report(warehouse):
    documents = warehouse.table("documents")
    texts = {
        row.doc_id: row.text and re.sub(r"[\r\n]+", " ", row.text) for row in documents
    }
    expected = expected_entries(bf.tfidf(bf.counts(texts)))
    assert_same_rows(warehouse.run(reports.document_table_report), expected)


@pytest.mark.parametrize(
    ("query", "algorithm", "least_at_home"),
    [
        (reports.hashed_kmeans_report, "K-Means", 0.8),
        (reports.hashed_bisecting_report, "Bisecting K-Means", 0.7),
    ],
)
def test_hashed_reports(warehouse, lines, query, algorithm, least_at_home):
    rows = warehouse.run(query)
    assert sorted(row.doc_id for row in rows) == list(lines)
    clusters = defaultdict(list)
    for row in rows:
        clusters[row.cluster_id].append(row)
    assert len(clusters) >= 2 and set(clusters) <= set(range(1, 9))

    wssse = sum(row.sq_dist for row in rows)
    for members in clusters.values():
        error = sum(row.sq_dist for row in members)
        terms = bf.top_by_count(lines[row.doc_id] for row in members)
        assert_same_rows(
            [
                (row.algorithm, row.size, row.error, row.wssse, row.terms)
                for row in members
            ],
            [(algorithm, len(members), error, wssse, terms)] * len(members),
        )

    labels = {row.doc_id: row.cluster_id for row in rows}
    nearest_centroid_rate, expected_wssse = bf.Points(bf.hashed_tfidf(lines)).fit_of(
        labels
    )
    assert nearest_centroid_rate >= least_at_home
    assert wssse == pytest.approx(expected_wssse, rel=0.05)


def expected_status(request, n_docs):
    def parse_int_or_zero(text):
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text or "") else 0

    if request.mode_arg not in ("W", "T", "K", "B"):
        return "bad_mode"
    if (
        not (1 if request.mode_arg in "WT" else 2)
        <= parse_int_or_zero(request.k_arg)
        <= n_docs
    ):
        return "bad_k"
    return (
        "done"
        if 1 <= parse_int_or_zero(request.iterations_arg) < 2**31
        else "bad_iterations"
    )


def test_requested_jobs(warehouse, lines, tmp_path):
    stale_dir = tmp_path / "reports" / "request_id=1"
    stale_dir.mkdir(parents=True)
    (stale_dir / "part-0.json").write_text("{}")

    rows = {
        r.request_id: r
        for r in warehouse.run(reports.run_requested_jobs, output=tmp_path)
    }

    requests = warehouse.table("run_requests")
    assert len(rows) == len(requests) and not stale_dir.exists()
    for request in requests:
        row = rows[request.request_id]
        report_dir = tmp_path / "reports" / f"request_id={request.request_id}"
        assert row.status == expected_status(request, len(lines))
        if row.status != "done":
            assert row[2:] == (None,) * 4 and not report_dir.exists()
            continue
        k = int(request.k_arg)
        max_passes = int(request.iterations_arg)
        assert (row.n_clusters, row.n_documents) == (k, len(lines))
        assert row.algorithm == (
            "Bisecting K-Means" if request.mode_arg == "B" else "K-Means"
        )
        assert float(read_stored_report(report_dir)["WSSSE"]) == pytest.approx(
            row.wssse
        )
        if request.mode_arg in "WT":
            bags = bf.counts(lines)
            points = bf.Points(bags if request.mode_arg == "W" else bf.tfidf(bags))
            assert row.wssse == pytest.approx(
                points.kmeans(k, max_passes=max_passes).wssse
            )


def test_publish_review_clusters_saves_model(sample, tmp_path):
    bags = bf.counts(sample.texts())
    points = bf.Points(bf.tfidf(bags))
    run = points.kmeans(5)
    rows = sample.run(reports.publish_review_clusters, output=tmp_path)
    assert_same_rows(rows, run.assignments(points))

    model = Model.load(sample.spark, tmp_path)
    assert model.weighting.idf.n_rows == len(bf.document_frequencies(bags))
    assert_same_rows(
        model.centres.cells.select("cluster", "feature", "weight").collect(),
        [
            (c, points.features[d], run.centres[c, d])
            for c, d in zip(*run.centres.nonzero())
        ],
    )


def test_resumed_run_matches_uninterrupted_run(warehouse):
    run = bf.Points(bf.counts(warehouse.texts())).kmeans(5)
    n_passes = len(run.trace)
    assert n_passes > 3
    assert_same_rows(
        warehouse.run(reports.resume_kmeans_after_stop),
        [(n, run.sizes[n], run.errors[n], n_passes, n_passes - 3) for n in range(5)],
    )
