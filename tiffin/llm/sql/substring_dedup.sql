WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead = 50 AS is_whole, string_agg(word, ' ') OVER ahead AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), judged AS (
    SELECT row_no, place, word,
        coalesce(is_whole AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeats
    FROM windows
), kept AS (
    SELECT * FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING)
), remains AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (row_no)
