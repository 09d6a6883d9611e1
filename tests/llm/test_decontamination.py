import random

import pytest

from termflock.llm import decontamination
from termflock.plans.joins import BROADCAST_LIMIT_KEY
from termflock.plans.layout import create_df_from_rows
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def make_benchmark(spark, items):
    return create_df_from_rows(spark, items, "item_id long, text string")


@pytest.mark.parametrize("limit", [2**28, 20_000], ids=["one block", "several blocks"])
def test_overlaps_match_brute_force(spark, configure, tmp_path, limit):
    configure(BROADCAST_LIMIT_KEY, limit)
    rng = random.Random(0)

    def make_text(n_words):
        return " ".join(rng.choices(["a", "B,", "é", "a_a", "7"], k=n_words))

    rows = [(i, make_text(rng.randint(0, 80))) for i in range(100)]
    rows += [
        (None, make_text(60)),
        rows[3],
        (200, None),
        (201, "?!"),
        (202, make_text(30_000)),
    ]
    items = [(i * 7, make_text(rng.randint(4, 12))) for i in range(12)]
    items += [
        (None, make_text(8)),
        (7, make_text(8)),
        items[0],
        (1, None),
        (2, ""),
        (3, "a unseen a"),
    ]
    decontamination.index_corpus(make_documents(spark, rows), 900).write.parquet(
        f"{tmp_path}/index"
    )
    indexes = spark.read.parquet(f"{tmp_path}/index")
    actual = decontamination.find_overlaps(
        indexes, make_benchmark(spark, items), window=6
    ).collect()
    hits = [
        [position for span in row.spans for position in range(*span)] for row in actual
    ]
    assert [row.n_hit for row in actual] == list(map(len, hits))
    assert all(
        a.end < b.start for row in actual for a, b in zip(row.spans, row.spans[1:])
    )
    assert_same_rows(
        [
            (row.doc_id, row.n_words, hit, row["items"])
            for row, hit in zip(actual, hits)
        ],
        brute_force.find_overlaps(rows, items, 6),
    )
    scan_df = decontamination.scan_overlaps(
        make_documents(spark, rows), make_benchmark(spark, items), 6, 500
    )
    assert sorted(map(repr, scan_df.collect())) == sorted(map(repr, actual))


def test_scan_plan_has_one_map_in_arrow_and_no_shuffle(spark, capsys):
    docs = make_documents(spark, [(1, "a b c")])
    benchmark = make_benchmark(spark, [(1, "b c")])
    decontamination.scan_overlaps(docs, benchmark).explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "Exchange" not in plan


def test_removes_contamination_without_matching_across_documents(spark):
    benchmark = make_benchmark(spark, [(1, "What is the capital of Peru?")])
    contaminated = "Élan: WHAT is the capital-of Peru? Lima. what is the capital"
    rows = [
        (1, contaminated),
        (None, contaminated),
        (2, "so what is"),
        (3, "the capital"),
        (1, None),
        (4, ""),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    filtered = decontamination.drop_contaminated(docs, benchmark, window=4).collect()
    assert_same_rows([row[:2] for row in filtered], rows[2:])
    cleaned = decontamination.remove_contaminated_spans(
        docs, benchmark, window=4
    ).collect()
    expected_cleaned = [(1, "Élan: ? Lima. "), (None, "Élan: ? Lima. ")]
    assert_same_rows([row[:2] for row in cleaned], expected_cleaned + rows[2:])
    assert_colliding_columns_preserved(filtered + cleaned)
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(
        rows
    )
