WITH RECURSIVE
worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT row_no, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM placed
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT row_no, count(shingle) AS size FROM worded LEFT JOIN shingles USING (row_no) GROUP BY row_no),
shared AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)
),
reachable (row_no, reached) AS (
    SELECT row_no, row_no FROM worded UNION SELECT row_no, b FROM reachable JOIN links ON a = reached
)
SELECT own.doc_id, size AS n_shingles, min(other.doc_id) AS component_id
FROM worded own JOIN sizes USING (row_no) JOIN reachable USING (row_no) JOIN worded other ON other.row_no = reached
GROUP BY own.row_no, own.doc_id, size
