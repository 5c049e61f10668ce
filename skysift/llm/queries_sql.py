"""DuckDB reference queries for the text jobs that can be expressed in plain SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWERCASE_TEXT_SQL)} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM worded),
shingled AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY count(*) OVER ahead = 4 OR n = 1
),
postings AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(origin) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM postings) USING (doc_id)
GROUP BY ALL
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_SQL.format(text="text")} AS words FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM worded),
passages AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM numbered
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
firsts AS (SELECT passage, min(doc_id) AS first_id FROM passages GROUP BY passage),
judged AS (
    SELECT doc_id, n, word, coalesce(bool_or(doc_id > first_id) OVER behind, false) AS is_removed
    FROM passages LEFT JOIN firsts USING (passage)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY n ROWS 49 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
