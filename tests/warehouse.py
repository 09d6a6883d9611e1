"""A small, fully synthetic review warehouse for testing edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
TABLE_SCHEMAS = {
    "reviews": {
        "review_id": ID,
        "business_id": ID,
        "stars": INT,
        "posted_at": TIME,
        "text": TEXT,
    },
    "review_files": {"file_id": ID, "file_name": TEXT, "file_text": TEXT},
    "review_feed": {
        "event_id": ID,
        "review_id": ID,
        "change_kind": TEXT,
        "changed_at": TIME,
        "received_at": TIME,
        "business_id": ID,
        "stars": INT,
        "text": TEXT,
    },
    "businesses": {
        "business_id": ID,
        "business_name": TEXT,
        "category": TEXT,
        "city": TEXT,
    },
    "review_tags": {"review_id": ID, "topic": INT},
    "topic_centres": {"topic": INT, "term": TEXT, "weight": pa.float64()},
    "run_requests": {
        "request_id": ID,
        "mode_arg": TEXT,
        "k_arg": TEXT,
        "iterations_arg": TEXT,
    },
    "documents": {"doc_id": ID, "text": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}

TOPIC_WORDS = {
    1: "pizza crust cheese oven slice sauce".split(),
    2: "car tire brake engine oil garage".split(),
    3: "room bed lobby towel pool checkin".split(),
}
COMMON_WORDS = "good the very nice bad".split()
EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    "",
    " ",
    "   ",
    " pizza  Good ",
    " pizza  Good",
    "car\ttire no\u00a0break line\u2028break",
    'say "pizza" 14" back\\slash \x01bell',
    "null NaN 007",
    "caf\u00e9 cafe\u0301 \uff5e \U0001f44d \u0130",
    "good pizza crust",
    "crust pizza good",
    "solitary",
    " ".join(["pool", "towel", "the", "room"] * 150),
]
REPEATED_PHRASE = "very good pizza"
FIRST_ID = 2**33
SKEWED_BUSINESS_ID = 2**34


class Warehouse:
    """Access a directory of Parquet tables from Spark, DuckDB or plain Python."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)

    def table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def texts(self):
        return {review.review_id: review.text for review in self.table("reviews")}

    def topics(self):
        """Return topics keyed by review ID, excluding null topics and orphaned tags."""
        texts = self.texts()
        tags = self.table("review_tags")
        return {
            t.review_id: t.topic
            for t in tags
            if t.topic is not None and t.review_id in texts
        }

    def added(self):
        return {
            e.event_id: e for e in self.table("review_feed") if e.change_kind == "add"
        }

    def given_centres(self):
        centres = {}
        for row in self.table("topic_centres"):
            centres.setdefault(row.topic, {})[row.term] = row.weight
        return dict(sorted(centres.items()))

    def run(self, query, **options):
        return query(self.spark, self.folder, **options).collect()

    def sql(self, statement):
        with duckdb.connect() as connection:
            for name in TABLE_SCHEMAS:
                connection.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                    name
                )
            return connection.sql(statement).to_arrow_table()


def write_tables(folder, **tables):
    """Write each table to Parquet, creating empty tables for any not provided."""
    Path(folder).mkdir(exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def generate_topic_text(rng, topic):
    words = rng.choices(TOPIC_WORDS[topic], k=rng.randint(4, 14)) + rng.choices(
        COMMON_WORDS, k=3
    )
    words.append(f"rare{rng.randint(0, 150)}")
    rng.shuffle(words)
    return " ".join(words)


def write_edge_case_warehouse(folder):
    rng = random.Random(7)
    topics = rng.choices(list(TOPIC_WORDS), weights=[3, 2, 1], k=100)
    texts = (
        [generate_topic_text(rng, topic) for topic in topics]
        + EDGE_CASE_TEXTS
        + [REPEATED_PHRASE] * 30
    )
    review_ids = [-5, 0, *(FIRST_ID + 3 * n for n in range(len(texts) - 2))]
    return write_tables(
        folder,
        reviews=_reviews(rng, review_ids, texts),
        review_files=_build_file_rows(
            rng, [text for text in texts if text is not None]
        ),
        review_feed=_build_feed_rows(rng, review_ids),
        businesses=_build_business_rows(),
        review_tags=_build_tag_rows(review_ids, topics, texts),
        topic_centres=_centres(),
        run_requests=_build_request_rows(),
        documents=[
            (
                7 * n,
                text and text.replace(" ", rng.choice(["\n", "\r\n\r\n", " \n"]), 2),
            )
            for n, text in enumerate(texts[60:125])
        ],
        embeddings=_build_embedding_rows(rng),
    )


def _reviews(rng, review_ids, texts):
    business_ids = [SKEWED_BUSINESS_ID] * 5 + [1, 2, 3, 4, 5, 6, 7, 99, None]
    timestamps = [
        datetime(2023, 12, 31, 23, 59, 59),
        datetime(2024, 1, 1),
        datetime(2024, 3, 9),
        None,
    ]
    stars = [1, 2, 3, 4, 5, 0, 10, None]
    rows = [
        (
            review_id,
            rng.choice(business_ids),
            rng.choice(stars),
            rng.choice(timestamps),
            text,
        )
        for review_id, text in zip(review_ids, texts)
    ]
    # Cover a business, a category and a month whose only review has no tokens.
    return [*rows, (17, 8, None, datetime(2022, 5, 5), None)]


def _build_business_rows():
    categories = [
        "food",
        "Food",
        "cars",
        "cars",
        None,
        "",
        "hotel",
        "quiet",
        "unreviewed",
    ]
    rows = [
        (n, f"Shop {n % 4}", category, None) for n, category in enumerate(categories, 1)
    ]
    return [*rows, (SKEWED_BUSINESS_ID, None, "food", "Town")]


def _build_tag_rows(review_ids, topics, texts):
    rows = list(zip(review_ids[:75], topics))
    rows += [
        (review_ids[75], None),
        (12345, 1),
        (12346, 9),
        (17, 6),
        (review_ids[texts.index("solitary")], 8),
    ]
    return rows + [
        (review_id, 1) for review_id in review_ids[100:112] + review_ids[-20:]
    ]


def _centres():
    rows = [
        (topic, term, 1.5 - n / 8)
        for topic in TOPIC_WORDS
        for n, term in enumerate(TOPIC_WORDS[topic])
    ]
    rows += [(1, "good", 0.5), (1, '14"', 0.25), (2, "", 0.125), (2, "pizza", -0.25)]
    rows += [(3, "nowhere", 0.5), (3, "nice", 0.0), (7, "elsewhere", 40.0)]
    # Topic 5 duplicates topic 2's centre, so their distances tie for every text.
    return rows + [(5, term, weight) for topic, term, weight in rows if topic == 2]


def _build_file_rows(rng, lines):
    texts = ["", "\n", "\r", "a b\r\n\nc\rd e", "ends twice\n\n", "ends oddly\r\r\n"]
    for start in range(0, len(lines), 50):
        terminated_lines = (
            line + rng.choice(["\n", "\r\n", "\r"])
            for line in lines[start : start + 50]
        )
        texts.append("".join(terminated_lines))
    file_ids = [10, 9, -3, FIRST_ID, 100, 2, 11, 1, 50]
    return [
        (file_id, "../same name.txt", text) for file_id, text in zip(file_ids, texts)
    ]


def _build_feed_rows(rng, review_ids):
    change_kinds = ["add"] * 8 + ["edit"] * 3 + ["delete"] * 2 + ["ADD", None]
    target_ids = review_ids[:12] + review_ids[100:104] + list(range(500, 520))
    rows = []
    for n in range(90):
        change_kind = rng.choice(change_kinds)
        received_at = datetime(2025, 1, 1, 23) + timedelta(days=n)
        # Align changed_at to every sixth day so events for a review often share a timestamp.
        changed_at = received_at - timedelta(days=n % 6 + rng.choice([0, 0, 0, 6, 42]))
        text = (
            rng.choice(EDGE_CASE_TEXTS)
            if n % 5 == 0
            else generate_topic_text(rng, rng.choice([1, 2, 3]))
        )
        payload = (
            (None, None)
            if change_kind == "delete"
            else (rng.choice([1, 5, None]), text)
        )
        business_id = rng.choice([1, SKEWED_BUSINESS_ID, None])
        rows.append(
            (
                9000 + n,
                rng.choice(target_ids),
                change_kind,
                changed_at,
                received_at,
                business_id,
                *payload,
            )
        )
    return rows + rng.choices(rows, k=15)


def _build_request_rows():
    valid = [
        ("W", "3", "2"),
        ("T", "+1", "01"),
        ("T", "1", "1"),
        ("K", "2", "1"),
        ("B", "3", "1"),
    ]
    invalid = [("w", "3", "2"), (None, None, None), ("K", "1", "2"), ("T", "9999", "0")]
    invalid += [
        ("B", " 3", "2"),
        ("W", "3", "0"),
        ("W", "3", "2147483648"),
        ("W", "3\n", "2"),
    ]
    return [(FIRST_ID + n, *args) for n, args in enumerate(valid + invalid)]


def _build_embedding_rows(rng):
    vectors = [[rng.gauss(n % 3 * (d % 4), 1) for d in range(64)] for n in range(50)]
    edge_cases = [None, [], [1.0] * 63, [1.0] * 65, [0.0] * 64, vectors[0]]
    edge_cases += [
        [invalid_value, *vectors[1][1:]]
        for invalid_value in (None, float("nan"), float("-inf"))
    ]
    return list(enumerate(vectors + edge_cases))
