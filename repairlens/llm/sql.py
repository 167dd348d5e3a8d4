"""Independent, naive reference implementations of selected corpus queries in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

from repairlens.llm.queries import SITE_RULES
from repairlens.llm.rows import WORD_PATTERN
from repairlens.llm.url_filters import BLOCKED_PATTERNS

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

WITHOUT_REPEATED_PASSAGES_SQL = f"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{WORD_PATTERN}') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS first,
        unnest([md5(array_to_string(words[i:i + 49], ' ')) FOR i IN range(1, len(words) - 48)]) AS w
    FROM docs),
repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY w)),
removed AS (SELECT DISTINCT doc_id, unnest(range(first, first + 50)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 1], ' ')
        FOR i IN range(1, greatest(len(words), least(len(words), 1) + 1))]) AS shingles
    FROM (
        SELECT doc_id,
            regexp_extract_all(translate(coalesce(text, ''), {_TO_LOWER}), '{WORD_PATTERN}') AS words
        FROM documents)),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM docs),
links AS MATERIALIZED (
    SELECT a.doc_id AS source, b.doc_id AS target FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, target FROM reached JOIN links ON source = other)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM docs JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

URL_VERDICTS_SQL = f"""
WITH parts AS (
    SELECT page_id, translate(p.host, {_TO_LOWER}) AS host, p.path, p.query FROM (
        SELECT page_id, regexp_extract(
            coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', ['host', 'path', 'query']) AS p
        FROM pages)),
sites AS (
    SELECT *, split_part(rule, '/', 1) AS site FROM (
        SELECT unnest({list(SITE_RULES)}) AS rule, unnest({list(SITE_RULES.values())}) AS verdict)),
patterns AS (
    SELECT pattern, '*' || if(pattern[1] BETWEEN 'a' AND 'z', '[!a-z0-9]', '')
        || if(pattern[-1] = '|', pattern[:-2] || ' ', pattern || '[!a-z0-9]*') AS shape
    FROM (SELECT unnest({list(BLOCKED_PATTERNS)}) AS pattern)),
judged AS (
    SELECT *,
        (SELECT max_by(s, length(rule)) FROM sites s WHERE suffix('.' || host, '.' || site)
            AND prefix(site || path, rule)) AS by_site,
        (SELECT last(pattern ORDER BY length(pattern), pattern) FROM patterns
            WHERE translate(' ' || host || path || query || ' ', {_TO_LOWER}) GLOB shape) AS fitting
    FROM parts)
SELECT page_id, host, path, by_site.rule,
    coalesce(by_site.verdict, if(fitting IS NULL, 'allow', 'block')) AS verdict,
    if(by_site IS NULL, fitting, NULL) AS pattern
FROM judged
"""
