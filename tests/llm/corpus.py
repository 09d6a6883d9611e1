"""Small corpus tables for tests. All texts, addresses and card numbers are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from termflock.plans.layout import create_df_from_rows

SYLLABLES = {
    "en": ["th", "ing", "wh", "ou", "ed", "ly", "sh", "ea"],
    "de": ["sch", "ung", "ü", "ei", "pf", "keit", "ß", "ge"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment", "aux", "è"],
}
FOOTER = "All rights reserved by the authors."

# Column names that the operators use internally, plus some that need quoting.
COLLIDING_COLUMNS = (
    "text_key _text_key0 _hot0 _row _partition _offset row other size group_key number place node "
    "first_id n_rows block rate _rate0 _copy0 copies source_key _group0 _keeper0 _spans0 items "
    "row_key _row_key0 _dropped0 _lines0 line key_low score count root a.b"
).split() + ["two words"]


def prose(chance, n_words, lang="en"):
    """Generate random text from the language's syllables, with about twelve words per line."""
    lengths = (chance.randint(1, 4) for _ in range(n_words))
    words = ("".join(chance.choices(SYLLABLES[lang], k=length)) for length in lengths)
    return "".join(word + chance.choice(" " * 11 + "\n") for word in words).rstrip()


def junk(chance, n_words):
    words = prose(chance, n_words).split()
    styles = [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word + "$$$" for word in words),
        " ".join(words[:1] * n_words),
    ]
    return chance.choice(styles)


def apply_random_edits(chance, text, n_edits):
    words = text.split()
    for position in chance.sample(range(len(words)), n_edits):
        words[position] = f"edit{chance.randrange(40)}"
    return " ".join(words)


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_df_from_rows(spark, rows, "doc_id long, text string").coalesce(3)


def with_colliding_columns(df):
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS
    )


def read_rows(corpus_dir, table_name):
    return pq.read_table(f"{corpus_dir}/{table_name}.parquet").to_pylist()


def write_edge_case_corpus(corpus_dir, empty=False):
    rng = random.Random(1)
    items = [prose(rng, 25), prose(rng, 10), "Zyx wvu, tsr!", "", None, " ... "]
    langs = [rng.choice(list(SYLLABLES)) for _ in range(70)]
    texts = [prose(rng, rng.randint(30, 200), lang) for lang in langs]
    texts += [junk(rng, rng.randint(30, 200)) for _ in range(40)]
    quality = [1] * 70 + [0] * 40
    original = prose(rng, 400)
    texts += [
        original,
        original,
        original.replace(" ", "\t"),
        apply_random_edits(rng, original, 2),
    ]
    texts += [
        f"{prose(rng, 40)}\n{line}" for line in (FOOTER, f" {FOOTER.upper()}\r", FOOTER)
    ]
    texts += [f"{prose(rng, 80)} {item} {prose(rng, 9)}" for item in items[:3]]
    pii_text = "ann@mail.example.org 10.0.0.7 or 4111 1111 1111 1111 +1 555 010 0199"
    texts += [f"{prose(rng, 90)} {pii_text}"]
    texts += [None, None, "", "", " \n\t", "one", "🙂 İ KK\x00", prose(rng, 20_000)]
    ids = [7 * i + 2**33 * (i % 2) for i in range(len(texts))]
    langs += [None] * (len(texts) - len(langs))

    vectors = np.random.default_rng(1).normal(size=(90, 3)).tolist()
    vectors += [
        vectors[0],
        None,
        [0, 0, 0],
        [1, None, 0],
        [np.nan, 1, 1],
        [np.inf, 1, 1],
        [],
    ]
    pages = [
        f'<html lang="{lang}"><p>{text}</p>' for lang, text in zip(langs[:40], texts)
    ]
    pages += [pages[0], pages[0], None, "", texts[-1], texts[-1]]
    urls = [f"https://site{i % 7}.example.org/{i}" for i in range(len(pages) - 1)]
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": langs,
            "source": [rng.choice(["web", "web", "Books", "é", None]) for _ in texts],
            "n_chars": [text and len(text) or None for text in texts],
        },
        "labels": {
            "doc_id": [*ids[: len(quality) + 1], -5],
            "quality": pa.array([*quality, None, 1], pa.int32()),
            "toxic": pa.array([0] * (len(quality) + 2), pa.int32()),
        },
        "benchmark": {"item_id": [10, 9, 100, 3, 4, 5], "text": items},
        "embeddings": {
            "vec_id": ids[: len(vectors)],
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
        "pages": {"page_id": ids[: len(pages)], "url": [None, *urls], "html": pages},
    }
    for name, columns in tables.items():
        table = pa.table(columns)
        pq.write_table(table[:0] if empty else table, f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)
