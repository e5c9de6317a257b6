WITH
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT row_no, doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ) AS passage
    FROM placed
),
judged AS (
    SELECT row_no, place, word,
        place + 49 <= n AND rank() OVER (PARTITION BY passage ORDER BY doc_id NULLS LAST) > 1 AS starts_repeat
    FROM passages
),
kept AS (
    SELECT row_no, place, word FROM judged
    QUALIFY NOT bool_or(starts_repeat) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
),
joined AS (SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text FROM kept GROUP BY row_no)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN joined USING (row_no)
