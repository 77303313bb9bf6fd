"""Brute-force DuckDB SQL reference implementations of the corpus jobs that have a single correct result."""

_SPACED_WORDS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+')"""
_PLAIN_WORDS = r"""regexp_extract_all(
    lower(text), '[a-z0-9\x{C0}-\x{1FFF}\x{2070}-\x{2FFF}\x{3003}-\x{10FFFF}]+')"""


def _shingles_sql(table: str, key: str, words_expr: str) -> str:
    return f"""
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM (
        SELECT DISTINCT id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
        FROM (SELECT {key} AS id, {words_expr} AS w FROM {table}) WHERE len(w) > 0)"""


_COMPONENTS = """
    reach(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reach JOIN links ON a = other),
    components AS (SELECT id, least(id, min(other)) AS smallest FROM reach GROUP BY id)"""

BENCHMARK_LEAKS = f"""
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
    count(*) / i.size AS containment
FROM ({_shingles_sql("documents", "doc_id", _PLAIN_WORDS)}) d
JOIN ({_shingles_sql("benchmark", "item_id", _PLAIN_WORDS)}) i USING (s)
GROUP BY d.id, i.id, i.size HAVING 5 * count(*) >= 4 * i.size"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS ({_shingles_sql("documents", "doc_id", _SPACED_WORDS)}),
    links AS (
        SELECT x.id AS a, y.id AS b FROM shingles x JOIN shingles y USING (s)
        GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 85 * (x.size + y.size - count(*))),
    {_COMPONENTS}
SELECT doc_id, coalesce(size, 0) AS n_shingles, coalesce(smallest, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents
LEFT JOIN (SELECT DISTINCT id, size FROM shingles) sizes ON sizes.id = doc_id
LEFT JOIN components ON components.id = doc_id"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x <> 0]) > 0),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.vec_id <> y.vec_id
        WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95 END),
    {_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, coalesce(smallest, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN components ON id = vec_id"""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, action) AS (VALUES
        ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')),
    addresses AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict
FROM addresses LEFT JOIN LATERAL (
    SELECT rule_host || rule_path AS rule, action FROM rules
    WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ORDER BY length(rule) DESC LIMIT 1) ON true"""
