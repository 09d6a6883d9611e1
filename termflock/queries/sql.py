"""DuckDB common table expressions (CTEs) shared by the queries' ``*_SQL`` statements."""


def tokenized_ctes(source: str, name: str = "docs") -> str:
    """Build CTEs ``name`` (``source`` plus ``tokens``) and ``<name>_bags`` (per-doc term counts)."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT *, CASE WHEN text = '' THEN ['']
                       WHEN rtrim(text, ' ') <> '' THEN string_split(rtrim(text, ' '), ' ')
                       ELSE []::VARCHAR[] END AS tokens
        FROM ({source})),
    {name}_bags AS MATERIALIZED (
        SELECT doc_id, term, count(*) AS n, count(*) / any_value(n_tokens) AS tf
        FROM (SELECT doc_id, unnest(tokens) AS term, len(tokens) AS n_tokens FROM {name})
        GROUP BY doc_id, term)"""


def labelled_ctes(source: str, name: str = "docs") -> str:
    """Add CTEs ``<name>_distances`` (to each topic centre) and ``<name>_labelled`` (by nearest)."""
    return f"""{tokenized_ctes(source, name)},
    {name}_distances AS MATERIALIZED (
        SELECT doc_id, topic, coalesce(own, 0) + norm - 2 * coalesce(dot, 0) AS sq_dist
        FROM (SELECT doc_id, unnest((SELECT list(DISTINCT topic) FROM topic_centres)) AS topic
              FROM {name})
        JOIN (SELECT topic, sum(weight * weight) AS norm FROM topic_centres GROUP BY 1)
            USING (topic)
        LEFT JOIN (SELECT doc_id, sum(n * n) AS own FROM {name}_bags GROUP BY 1) USING (doc_id)
        LEFT JOIN (SELECT doc_id, topic, sum(n * weight) AS dot
                   FROM {name}_bags JOIN topic_centres USING (term) GROUP BY 1, 2)
            USING (doc_id, topic)),
    {name}_labelled AS MATERIALIZED (
        SELECT * FROM {name} JOIN (
            SELECT * FROM {name}_distances
            QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY sq_dist, topic) = 1)
        USING (doc_id))"""


def described(members: str) -> str:
    """Build the ``described`` CTE: size, error and most frequent terms of ``members`` per topic."""
    return f"""
    described AS (
        SELECT topic, coalesce(size, 0) AS size, coalesce(error, 0) AS error,
               coalesce(terms, []) AS terms
        FROM (SELECT DISTINCT topic FROM topic_centres)
        LEFT JOIN (SELECT topic, count(*) AS size, sum(sq_dist) AS error FROM {members} GROUP BY 1)
            USING (topic)
        LEFT JOIN (SELECT topic, list(term ORDER BY n DESC, term DESC)[:10] AS terms
                   FROM (SELECT topic, term, count(*) AS n
                         FROM (SELECT topic, unnest(tokens) AS term FROM {members}) GROUP BY 1, 2)
                   GROUP BY 1) USING (topic))"""


def select_events(*kinds: str) -> str:
    """Build a query that selects deduplicated feed events of the given kinds as documents."""
    in_list = ", ".join(f"'{kind}'" for kind in kinds)
    return f"SELECT DISTINCT event_id AS doc_id, * FROM review_feed WHERE change_kind IN ({in_list})"


REVIEWS = "SELECT review_id AS doc_id, * FROM reviews"

FILE_LINES = r"""
    SELECT row_number() OVER (ORDER BY file_id, line_no) - 1 AS doc_id, file_id, line_no, text
    FROM (SELECT file_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS text
          FROM (SELECT file_id,
                       regexp_split_to_array(regexp_replace(file_text, '(\r\n|\r|\n)\z', ''),
                                             '\r\n|\r|\n') AS lines
                FROM review_files WHERE file_text <> ''))"""

MERGED_REVIEWS = """
    WITH winners AS (
        SELECT * FROM review_feed WHERE change_kind IN ('add', 'edit', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY changed_at DESC, event_id DESC) = 1)
    SELECT review_id, business_id, stars, text, event_id AS last_event_id
    FROM winners WHERE change_kind <> 'delete'
    UNION ALL
    SELECT review_id, business_id, stars, text, NULL
    FROM reviews ANTI JOIN winners USING (review_id)"""

MERGED_DOCS = f"SELECT review_id AS doc_id, text FROM ({MERGED_REVIEWS})"

TFIDF = f"""{tokenized_ctes(REVIEWS)},
    vocabulary AS MATERIALIZED (
        SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, sum(n)::BIGINT AS total,
               count(*) AS df, ln((SELECT count(*) FROM reviews) / count(*)) AS idf
        FROM docs_bags GROUP BY term),
    weights AS MATERIALIZED (
        SELECT doc_id, term, tf * idf AS weight FROM docs_bags JOIN vocabulary USING (term))"""


def centroid_ctes(members_sql: str) -> str:
    """Add CTEs for ``members`` (doc_id, topic), their TF-IDF ``centroids`` and ``residuals``."""
    return f"""{TFIDF},
    members AS MATERIALIZED ({members_sql}),
    sizes AS (SELECT topic, count(*) AS size FROM members GROUP BY 1),
    centroids AS MATERIALIZED (
        SELECT topic, term, sum(weight) / size AS weight, size
        FROM members JOIN weights USING (doc_id) JOIN sizes USING (topic) GROUP BY 1, 2, size),
    norms AS (
        SELECT topic, coalesce(sum(weight * weight), 0) AS norm
        FROM sizes LEFT JOIN centroids USING (topic) GROUP BY 1),
    {distance_cte("members", "residuals")}"""


def distance_cte(pairs: str, name: str) -> str:
    """Build the CTE ``name`` with the document-to-centroid ``sq_dist`` of each row in ``pairs``."""
    return f"""
    {name} AS MATERIALIZED (
        SELECT doc_id, topic, if(raw < 1e-9, 0, raw) AS sq_dist FROM (
            SELECT doc_id, topic,
                   norm + coalesce(sum(w.weight * (w.weight - 2 * coalesce(c.weight, 0))), 0) AS raw
            FROM {pairs} JOIN norms USING (topic) LEFT JOIN weights w USING (doc_id)
            LEFT JOIN centroids c USING (topic, term) GROUP BY 1, 2, norm))"""


TAGGED = centroid_ctes(
    "SELECT doc_id, topic FROM docs JOIN review_tags USING (review_id) WHERE topic IS NOT NULL"
)
