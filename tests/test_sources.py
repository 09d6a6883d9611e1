import gzip
import json

import pytest

from termflock.plans.layout import create_df_from_rows
from termflock.sources import keyed_table, text_files
from termflock.sources.files import overwrite_table
from termflock.sources.keyed_table import KeyedTable
from termflock.sources.reports import read_report, write_report
from termflock.sources.text_files import read_corpus, store_corpus, write_text_files
from termflock.sources.versions import VersionStore
from tests.corpora import get_physical_plan


def test_read_corpus_assigns_doc_ids_in_path_order(spark, tmp_path):
    (tmp_path / "b c.txt").write_bytes(b"a b\r\n\nc\rd e")
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"first\n"))
    (tmp_path / "empty.txt").touch()
    rows = (
        read_corpus(spark, str(tmp_path)).select("doc_id", "line_no", "text").collect()
    )
    assert sorted(rows) == [
        (0, 1, "first"),
        (1, 1, "a b"),
        (2, 2, ""),
        (3, 3, "c"),
        (4, 4, "d e"),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", 501)
    (tmp_path / "large.txt").write_bytes(
        "".join(f"{n}\r\n" for n in range(2000)).encode()
    )
    corpus = read_corpus(spark, str(tmp_path / "large.txt"))
    assert corpus.rdd.getNumPartitions() > 10
    rows = corpus.select("doc_id", "line_no", "text").collect()
    assert sorted(rows) == [(n, n + 1, str(n)) for n in range(2000)]


def test_store_corpus_persists_doc_ids_and_supports_column_pruning(spark, tmp_path):
    (tmp_path / "lines.txt").write_text("a\nb\nc\n")
    docs, n_docs = store_corpus(spark, str(tmp_path))
    assert (sorted(docs.collect()), n_docs) == ([(0, "a"), (1, "b"), (2, "c")], 3)
    plan = get_physical_plan(docs.select("doc_id"))
    assert "Join" not in plan and "ReadSchema: struct<doc_id:bigint>" in plan


def test_write_text_files_uses_spark_writer_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "is_local", lambda spark: False)
    write_text_files(
        create_df_from_rows(spark, [(4, "x")], "file_id long, file_text string"),
        str(tmp_path),
    )
    assert (tmp_path / "_SUCCESS").exists() and (tmp_path / "file_id=4").is_dir()


@pytest.mark.parametrize("remote", [False, True])
def test_text_file_round_trip_preserves_lines(spark, tmp_path, monkeypatch, remote):
    if remote:
        monkeypatch.setattr(text_files, "mounted_path", lambda spark, path: None)
    files = [(10, "é\n\n"), (9, "x\r"), (-1, ""), (2, "\n"), (100, "y\r\nz")]
    write_text_files(
        create_df_from_rows(spark, files, "file_id bigint, file_text string"),
        str(tmp_path),
    )
    rows = sorted(read_corpus(spark, str(tmp_path)).collect())
    expected = [(2, ""), (9, "x"), (10, "é"), (10, ""), (100, "y"), (100, "z")]
    assert [(row.file_id, row.text) for row in rows] == expected


def test_write_text_files_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(0, 30, 1, 1).selectExpr(
        "id AS file_id", "repeat('a', 1000000) file_text"
    )
    original_map_in_arrow = type(files_df).mapInArrow
    n_oversized = spark.sparkContext.accumulator(0)

    def count_if_oversized(batch):
        n_oversized.add(int(batch.nbytes > 6_000_000))
        return batch

    def spy_map_in_arrow(df, write, schema):
        return original_map_in_arrow(
            df, lambda batches: write(map(count_if_oversized, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)
    original_conf = spark.conf.getAll
    write_text_files(files_df, str(tmp_path))
    assert [path.stat().st_size for path in tmp_path.iterdir()] == [1_000_000] * 30
    assert n_oversized.value == 0
    assert spark.conf.getAll == original_conf


def test_write_report_overwrites_with_single_escaped_json_object(spark, tmp_path):
    schema = (
        "algorithm string, wssse double, "
        "clusters array<struct<id: int, size: bigint, error: double, terms: array<string>>>"
    )
    terms = ['a"b', "back\\slash", "\t\x01", "\N{LINE SEPARATOR}", "\U0001f44d", ""]
    for wssse in (1.0, 0.1 + 0.2):
        entries = [{"id": 1, "size": 2, "error": wssse, "terms": terms}]
        report = create_df_from_rows(spark, [("K-Means", wssse, entries)], schema)
        write_report(report, str(tmp_path))
    [file] = tmp_path.glob("part-*")
    actual = json.loads(file.read_bytes())
    assert actual == {
        "algorithm": "K-Means",
        "WSSSE": "0.30000000000000004",
        "clusters": entries,
    }
    assert read_report(spark, str(tmp_path)).collect() == report.collect()


def test_overwrite_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        overwrite_table(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_upserts_survive_reopening_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    expected = {}
    for updates in ({1: "a", 2: "a"}, {2: "b", 3: "b"}, {2: None}, {4: "d"}, {1: "e"}):
        table = KeyedTable(spark, str(tmp_path), "key")
        table.upsert(
            create_df_from_rows(spark, updates.items(), "key int, value string")
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert [table.versions.read("rows", n).count() for n in range(5)] == [2, 2, 1, 3, 1]
    keys_df = create_df_from_rows(spark, [(1,), (9,)], "key int")
    assert table.read_matching(keys_df).collect() == [(1, "e")]


def test_compaction_rewrites_base_when_deltas_exceed_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 1)
    for updates in ({1: "a"}, {2: "b", 3: "b"}, {3: "c"}, {2: "d"}):
        table = KeyedTable(spark, str(tmp_path), "key")
        table.upsert(
            create_df_from_rows(spark, updates.items(), "key int, value string")
        )
    assert sorted(table.versions.read("rows", 2).collect()) == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    current_df = table.read()
    assert sorted(current_df.collect()) == [(1, "a"), (2, "d"), (3, "c")]
    assert {file.split("/")[-3] for file in current_df.inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_read_before_first_commit_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionStore(spark, str(tmp_path)).read("rows")
