-- Every window of 35 words is spelled out, and the words of those that occur twice are removed.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no,
           doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeats AS (
    SELECT row_no, place, word, width = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
),
kept_words AS (
    SELECT * FROM repeats
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING)
),
kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept_words
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
