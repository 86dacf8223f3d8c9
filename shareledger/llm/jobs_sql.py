"""DuckDB SQL reference queries for some of the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

from shareledger.llm.url_filter import BLOCKED_HOST_KEYWORDS


def _build_duplicate_groups_sql(width: int, percent: int) -> str:
    """Build a query that clusters duplicates by comparing all documents that share a shingle."""
    return rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id,
               regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                  '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
               len(words) AS n_words
        FROM texts),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
               string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                   ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS shingle
        FROM placed QUALIFY place = 1 OR place + {width - 1} <= n_words),
    sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    pairs AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= {percent} * (a.n_shingles + b.n_shingles - shared)),
    reachable(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM sizes
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = reached)
    SELECT doc_id, n_shingles, min(reached) AS component_id
    FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
    """


NEAR_DUPLICATES = _build_duplicate_groups_sql(width=5, percent=75)

CLOSE_COPIES = f"SELECT *, doc_id = component_id AS kept FROM ({_build_duplicate_groups_sql(width=3, percent=85)})"

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
               sha256(coalesce(html, '')) AS payload_digest,
               min(page_id) OVER (PARTITION BY html) AS first_id,
               payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS revisit
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
           if(revisit, 'revisit', 'response') AS record_type,
           if(revisit, first_id, NULL) AS refers_to
    FROM payloads
"""

URL_VERDICTS = f"""
    WITH site_rules(host, path, verdict) AS (
        VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
               ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
    unwanted AS (SELECT unnest(string_split('{BLOCKED_HOST_KEYWORDS}', ' ')) AS word),
    addresses AS (
        SELECT page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages),
    matched AS (
        SELECT a.*,
               (SELECT max_by(r, length(r.host || r.path)) FROM site_rules r
                WHERE ends_with('.' || a.host, '.' || r.host)
                  AND starts_with(a.path, r.path)) AS site,
               (SELECT max_by(word, (length(word), word)) FROM unwanted
                WHERE list_contains(regexp_split_to_array(a.host, '[^a-z0-9]'), word)) AS word
        FROM addresses a)
    SELECT page_id, host, path, site.host || site.path AS rule,
           coalesce(site.verdict, if(word IS NULL, 'allow', 'block')) AS verdict,
           if(site IS NULL, '*^' || word || '^*', NULL) AS pattern
    FROM matched
"""
