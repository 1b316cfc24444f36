"""DuckDB SQL reference implementations of two corpus queries, used by the tests to verify their results."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT row_number() OVER () AS page_row, page_id,
           translate(split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           substr(address, length(host) + 1) AS path
    FROM (SELECT page_id,
                 CASE WHEN contains(url, '://')
                      THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '?', 1), '#', 1)
                      ELSE '' END AS address
          FROM pages)
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length(rule_host || rule_path) DESC) = 1
"""

WORDS_LEFT_AFTER_REPEATS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_repeat FROM windows
), kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
), rejoined AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN rejoined USING (doc_id)
"""
