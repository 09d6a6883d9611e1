import random
import shutil

from termflock.llm import line_dedup
from termflock.llm.line_dedup import LineIndex, LineDedupConfig
from tests.comparing import assert_same_rows
from tests.llm.brute_force import deduplicated_lines
from tests.llm.corpus import (
    FOOTER,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def test_incremental_updates_match_full_rebuild(spark, tmp_path):
    rng = random.Random(0)
    lines = [f"shared line {i}" for i in range(150)] + ["short"]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=8))) for doc_id in range(90)]
    rng.shuffle(rows)

    def assert_matches_brute_force(indexed_rows):
        actual = (
            LineIndex(spark, str(tmp_path))
            .deduplicate(make_documents(spark, rows))
            .collect()
        )
        assert_same_rows(actual, deduplicated_lines(rows, indexed_rows, 6, 3))

    index = LineIndex(spark, str(tmp_path), LineDedupConfig(min_length=6), n_shards=4)
    index.insert(make_documents(spark, rows[:12]))
    index.insert(make_documents(spark, rows[5:]))
    assert_matches_brute_force(rows)
    index.delete(make_documents(spark, [*rows[:40], (999, None)]).select("doc_id"))
    assert_matches_brute_force(rows[40:])
    index.insert(make_documents(spark, rows[30:40]))
    assert_matches_brute_force(rows[30:])
    index.delete(make_documents(spark, rows))
    assert_matches_brute_force([])


def test_snapshot_is_self_contained_and_supports_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "UPDATES_PER_SNAPSHOT", 1)
    rows = [
        (doc_id, f"{FOOTER}\nthe line of every {doc_id % 2} document")
        for doc_id in range(6)
    ]
    index = LineIndex(spark, f"{tmp_path}/old", n_shards=2)
    index.insert(make_documents(spark, rows))
    index.delete(make_documents(spark, rows[5:]))
    monkeypatch.undo()

    snapshot = shutil.copytree(tmp_path / "old/version=2", tmp_path / "new/version=2")
    indexed_ids = {
        row.doc_id for row in spark.read.parquet(f"{snapshot}/references").collect()
    }
    assert indexed_ids == {0, 1, 2, 3, 4}
    index = LineIndex(spark, f"{tmp_path}/new")
    actual = index.deduplicate(make_documents(spark, rows)).collect()
    assert_same_rows(actual, deduplicated_lines(rows, rows[:5], 20, 3))
    index.delete(make_documents(spark, rows[4:5]))
    actual = index.deduplicate(make_documents(spark, rows)).collect()
    assert_same_rows(actual, deduplicated_lines(rows, rows[:4], 20, 3))


def test_handles_edge_case_rows(spark, tmp_path, either_plan):
    boundary_line, short_line = "é" * 20, "🙂" * 19
    rows = [
        (doc_id, f"{boundary_line}\n{short_line}\n\t{FOOTER.upper()}\r\n")
        for doc_id in (1, 2)
    ]
    rows += [
        (
            3,
            f"{FOOTER}\n{short_line}\n{boundary_line}\n{FOOTER}\n{boundary_line.upper()}",
        ),
        (0, f"{FOOTER}\n" * 3000),
    ]
    rows += [(None, FOOTER), (4, None), (5, ""), (1, FOOTER)]
    rows += [(6, "only one document has this line")] * 3
    docs = with_colliding_columns(make_documents(spark, rows))
    index = LineIndex(spark, str(tmp_path))
    index.insert(docs)
    actual = index.deduplicate(docs).collect()
    assert_same_rows(
        [row[:2] + row[-2:] for row in actual], deduplicated_lines(rows, rows, 20, 3)
    )
    assert_colliding_columns_preserved(actual)
