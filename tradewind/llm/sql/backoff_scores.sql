WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{M}\p{N}]+') AS words
    FROM documents
), tokens AS (
    SELECT doc_id, place, lag(word, 2) OVER text AS a, lag(word) OVER text AS b, word AS c
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM tokens
), scored AS (
    SELECT doc_id, n1,
        least(place, 3) - CASE WHEN n3 > 0 THEN 3 WHEN n2 > 0 THEN 2 ELSE 1 END AS dropped,
        CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER text
             WHEN n2 > 0 THEN n2 / lag(n1) OVER text
             ELSE (n1 + 1) / (n0 + 1) END AS frequency
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(n1) AS n_words, count(*) FILTER (n1 = 0) AS n_unknown,
    count(*) FILTER (dropped > 0) AS n_backed_off,
    coalesce(sum(log10(frequency * pow(0.4, dropped))), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
