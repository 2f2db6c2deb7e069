"""Reference DuckDB queries that the tests compare with some of the predefined jobs. Not designed to scale."""

BASE_QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, place, [word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text] AS run
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT row_no, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS covered
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (row_no)
"""

JACCARD_LINK_COUNTS = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place <= greatest(n - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS (
    SELECT own.row_no
    FROM sized own JOIN sized other ON own.shingle = other.shingle AND own.row_no <> other.row_no
    GROUP BY own.row_no, other.row_no, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
)
SELECT doc_id, count(links.row_no) AS n_links
FROM texts LEFT JOIN links ON texts.row_no = links.row_no
GROUP BY texts.row_no, doc_id
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, last_page, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_page AS is_revisit
    FROM pages
)
"""
