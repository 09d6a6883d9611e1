"""Tests that using a fit's result collects only the required data to the driver."""

import pytest

from termflock.operators import features
from termflock.operators.kmeans import spread_seeds
from termflock.plans.joins import COLLECT_LIMIT_KEY, Lookup
from tests.comparing import assert_same_rows
from tests.corpora import make_documents

# Synthetic test data: two topics, plus five terms unique to each document.
TEXTS = [
    f"theme{n % 2} " * 9 + " ".join(f"word{n}x{i}" for i in range(5)) for n in range(60)
]


@pytest.fixture
def docs(spark):
    return make_documents(spark, [*TEXTS, "", None])


@pytest.fixture
def collected(monkeypatch):
    """Record each lookup that is collected for a Python task or a broadcast join."""
    lookups = []

    def make_spy_property(getter):
        return property(lambda lookup: lookups.append(lookup) or getter(lookup))

    monkeypatch.setattr(Lookup, "local", make_spy_property(Lookup.local.func))
    monkeypatch.setattr(Lookup, "hinted", make_spy_property(Lookup.hinted.fget))
    return lookups


def test_spread_seeds_collects_idf_only_for_candidates(docs, configure, collected):
    configure(COLLECT_LIMIT_KEY, 8)
    vectors = features.tfidf(docs)
    seeds = spread_seeds(vectors, 2, scans=1).packed().drop("cluster").collect()
    idf_row_counts = [
        lookup.n_rows for lookup in collected if "idf" in lookup.table.columns
    ]
    assert max(idf_row_counts) <= 5 * 5 + 2
    seed_ids = {row.doc_id for row in seeds}
    assert len(seed_ids) == 2
    assert_same_rows(
        seeds, [row for row in vectors.packed().collect() if row.doc_id in seed_ids]
    )
