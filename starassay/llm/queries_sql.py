"""DuckDB equivalents of the corpus queries that can be fully expressed in SQL."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

EXACT_DUPLICATES = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, sha256(coalesce(text, '')) AS digest,
        {_WORDS} AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc,
        CASE WHEN len(words) = 0 THEN '#' || digest ELSE array_to_string(words[i : i + 4], ' ') END
            AS shingle
    FROM docs, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(i)),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc, other FROM links
    UNION SELECT reach.doc, links.other FROM reach JOIN links ON reach.other = links.doc),
classes AS (
    SELECT reach.doc, min(doc_id) AS class_id, count(*) AS class_size
    FROM reach JOIN docs ON reach.other = docs.doc GROUP BY reach.doc),
degrees AS (
    SELECT links.doc, count(*) - 1 AS n_links, count(DISTINCT digest) - 1 AS n_linked_texts
    FROM links JOIN docs ON links.other = docs.doc GROUP BY links.doc)
SELECT doc_id, class_id, class_size, n_links, n_linked_texts
FROM docs JOIN classes USING (doc) JOIN degrees USING (doc)
"""


def _nearest_centroid_cte(step: int) -> str:
    return f"""
nearest{step} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM components JOIN centroids{step} USING (axis) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _update_centroids_cte(step: int) -> str:
    return f"""{_nearest_centroid_cte(step)},
centroids{step + 1} AS MATERIALIZED (
    SELECT cluster, axis, coalesce(mean, c) AS c
    FROM centroids{step} LEFT JOIN (
        SELECT cluster, axis, floor(sum(x) / count(*))::BIGINT AS mean
        FROM nearest{step} JOIN components USING (vec_id) GROUP BY ALL) USING (cluster, axis))"""


EMBEDDING_CLUSTERS = f"""
WITH usable AS (
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
components AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS axis, floor(64 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM usable),
centroids0 AS MATERIALIZED (
    SELECT cluster, axis, x AS c FROM components JOIN (
        SELECT vec_id, (row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1)::INT AS cluster
        FROM usable QUALIFY cluster < 16) USING (vec_id)),
{",".join(map(_update_centroids_cte, range(3)))}, {_nearest_centroid_cte(3)}
SELECT vec_id, cluster, distance,
    (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
    (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM nearest3 JOIN (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY axis)) AS centroid_sha256
    FROM centroids3 GROUP BY cluster) USING (cluster)
"""
