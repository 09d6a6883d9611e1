"""Queries that run each operator on a full corpus folder. Each takes ``(spark, folder)``."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2

from termflock.llm import decontamination, mixing, sharding, warc
from termflock.llm.embedding_dedup import find_near_duplicate_vectors
from termflock.llm.jaccard import JaccardJoin
from termflock.llm.language import TextModel, identify_languages
from termflock.llm.line_dedup import LineIndex, LineDedupConfig
from termflock.llm.personal_data import (
    DISCOVERED_KIND,
    SEED_KINDS,
    PersonalDataDetector,
)
from termflock.llm.prefixes import JaccardSimilarity
from termflock.llm.quality import QualityModel, is_held_out
from termflock.llm.tables import read_table
from termflock.plans.checkpoints import scratch_path, scratch_table
from termflock.plans.layout import repartition_small_scan

N_SHARDS = 16
MIN_QUALITY = 0.3
BENCHMARK_WINDOW = 10
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_rate": 2.0}

# The SQL statements below are naive DuckDB reference implementations that give the same results.
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and colocating duplicates."""
    sized_docs = sharding.add_size_and_group_key(read_table(spark, folder, "documents"))
    checksum = "crc32(coalesce(text, '')) AS text_crc32"
    doc_metadata = sized_docs.selectExpr("doc_id", "size", checksum, "group_key")
    return sharding.assign_shards(scratch_table(doc_metadata), N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot"),
        "int(NULL) AS grown_shard",
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each page's language with a text model trained on all labelled documents."""
    model = TextModel.fit(_read_documents(spark, folder))
    return identify_languages(_read_pages(spark, folder), model)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings into connected components by cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.95
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.95 END),
reach AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT vec_id, b FROM reach JOIN links ON other = a)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reach GROUP BY vec_id
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all pages through WARC files and return the record metadata."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_read_pages(spark, folder), path)
    return warc.read_archives(spark, path).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("n_segments", "status"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard index of at least 0.9 over three-word shingles."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(docs, JaccardSimilarity(width=3, threshold=0.9)).groups()


NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(w) - 2, least(len(w), 1))),
        lambda i: concat_ws(' ', w[i + 1], w[i + 2], w[i + 3]))) AS shingles
    FROM worded),
cells AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b FROM cells x JOIN cells y USING (shingle)
    GROUP BY x.doc_id, y.doc_id, x.n, y.n HAVING 100 * count(*) >= 90 * (x.n + y.n - count(*))),
reach AS (
    SELECT doc_id, len(shingles) AS n_shingles, doc_id AS other FROM sets
    UNION SELECT doc_id, n_shingles, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reach GROUP BY ALL
"""


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from the benchmark."""
    docs = _read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return decontamination.scan_overlaps(docs, benchmark, BENCHMARK_WINDOW).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
BENCHMARK_OVERLAP_SQL = f"""
WITH worded AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS w FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, w[i + 1 : i + 10] AS phrase
    FROM (SELECT item_id, {_WORDS_SQL} AS w FROM benchmark),
        unnest(range(greatest(len(w) - 9, least(len(w), 1)))) AS starts(i)),
places AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place FROM worded)),
phrases AS (
    SELECT doc_id, place, ahead[1 : n] AS phrase
    FROM places JOIN (SELECT DISTINCT len(phrase) AS n FROM windows) ON n <= len(ahead)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase))
SELECT doc_id, len(w) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY ALL
"""


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, with a fifth of the labels held out for evaluation."""
    train_labels = read_table(spark, folder, "labels").where(~is_held_out())
    docs = _read_documents(spark, folder)
    score = QualityModel.fit(docs, train_labels).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix at 150% of the corpus size."""
    docs = read_table(spark, folder, "documents")
    doc_sizes = scratch_table(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    return mixing.count_copies(
        doc_sizes, mixing.compute_sampling_rates(doc_sizes, **MIX_CONFIG)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Index the lines of all documents and hash each text after removing its repeated lines."""
    docs = _read_documents(spark, folder)
    rules = LineDedupConfig(min_length=20, min_documents=3)
    index = LineIndex(spark, scratch_path(spark, "line-index"), rules)
    index.insert(docs)
    return index.deduplicate(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(coalesce(text, ''), 256) AS kept_sha256"
    )


DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id != keeper) AS n_dropped,
    sha256(coalesce(
        string_agg(text, chr(10) ORDER BY place) FILTER (doc_id = coalesce(keeper, doc_id)),
        '')) AS kept_sha256
FROM keyed LEFT JOIN repeated USING (key) GROUP BY doc_id
"""


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the personal data spans in each document, detected by rules or by context patterns."""

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans_sql: str) -> Column:
        entry_sql = "concat_ws(':', span.kind, span.start, span.end)"
        return expr(f"array_join(transform({spans_sql}, span -> {entry_sql}), ',')")

    rule_based_spans = format_spans(
        f"filter(spans, span -> span.kind != '{DISCOVERED_KIND}')"
    )
    annotated = PersonalDataDetector(read_table(spark, folder, "documents")).annotate()
    return annotated.select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        sha2(rule_based_spans, 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
        count_spans(DISCOVERED_KIND),
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "documents"), "doc_id")


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, folder, "pages"), "page_id")
