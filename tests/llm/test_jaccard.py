import random
from collections import Counter

import pytest

from termflock.llm import jaccard
from termflock.llm.jaccard import JaccardJoin
from termflock.llm.prefixes import JaccardSimilarity
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    FOOTER,
    assert_colliding_columns_preserved,
    make_documents,
    apply_random_edits,
    prose,
    with_colliding_columns,
)


def make_near_duplicates():
    """Generate near-duplicates above and below each threshold, sliding windows and boilerplate texts."""
    rng = random.Random(3)
    texts = []
    for n_words, n_copies in [(8, 10), (33, 15), (64, 15), (130, 90), (500, 8)]:
        original = prose(rng, n_words)
        for _ in range(n_copies):
            words = apply_random_edits(rng, original, rng.randint(0, 4)).split()
            texts.append(" ".join(words[rng.randint(0, n_words // 8) :]))
    source_words = prose(rng, 200).split()
    texts += [" ".join(source_words[start : start + 80]) for start in range(0, 120, 3)]
    texts += [f"{FOOTER} " * 2 + prose(rng, rng.randint(0, 3)) for _ in range(30)]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize("width, threshold", [(3, 0.9), (1, 0.5), (2, 1.0)])
def test_groups_and_pairs_are_exact(spark, width, threshold):
    rows = make_near_duplicates()
    join = JaccardJoin(make_documents(spark, rows), JaccardSimilarity(width, threshold))
    assert_same_rows(
        join.groups().collect(), brute_force.jaccard_groups(rows, width, threshold)
    )
    texts, ids = zip(
        *{text: doc_id for doc_id, text in sorted(rows, reverse=True)}.items()
    )
    _, edges = brute_force.jaccard_links(texts, width, threshold)
    expected = [
        (*sorted((ids[a], ids[b])), similarity) for (a, b), similarity in edges.items()
    ]
    assert_same_rows(join.pairs().collect(), expected)


def test_large_near_duplicate_group_is_split_without_losing_edges(
    spark, monkeypatch, beyond_broadcast
):
    monkeypatch.setattr(jaccard, "SLICE_NODES", 8)
    rows = make_near_duplicates()
    groups = JaccardJoin(make_documents(spark, rows)).groups().collect()
    assert_same_rows(groups, brute_force.jaccard_groups(rows, 5, 0.8))


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    long_text = prose(random.Random(0), 60_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (None, None),
        (5, "A b"),
        (6, "a\tB "),
    ]
    rows += [
        (7, "É b"),
        (8, "é b"),
        (None, "a b"),
        (9, "twice"),
        (9, "twice"),
        (9, "other"),
    ]
    rows += [
        (10, "1 2 3 4 5 6 7 8 9"),
        (11, "1 2 3 4 5 6 7 8"),
        (13, long_text),
        (12, long_text + " more"),
    ]
    docs = with_colliding_columns(make_documents(spark, rows))
    join = JaccardJoin(docs)
    assert_same_rows(join.groups().collect(), brute_force.jaccard_groups(rows, 5, 0.8))
    deduplicated = join.keep_one_per_group()
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 2, 3, 4, None, 5, 7, 8, 9, 9, 10, 12]
    )
    assert_colliding_columns_preserved(deduplicated)


def test_groups_heavily_duplicated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    duplicates_df = spark.range(200_000).selectExpr("5L AS doc_id", f"'{text}' AS text")
    docs = duplicates_df.union(
        make_documents(spark, [(3, text + " more"), (9, text), (4, "something else")])
    )
    actual = (
        JaccardJoin(docs).groups().groupBy("doc_id", "component_id").count().collect()
    )
    assert_same_rows(actual, [(3, 3, 1), (4, 4, 1), (5, 3, 200_000), (9, 3, 1)])
