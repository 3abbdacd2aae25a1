-- Each year's status and content after a backfill of 2006 to 2015 from text files.
WITH files AS MATERIALIZED ${flow_file_headers},
lines AS MATERIALIZED ${parsed_flow_lines},
years AS (
    SELECT co_ano,
           CASE
               WHEN (SELECT count(DISTINCT flow) FROM files WHERE file_year = y.co_ano) < 2
                   THEN 'missing_file'
               WHEN co_ano IN (SELECT file_year FROM files WHERE NOT complete) THEN 'missing_column'
               WHEN co_ano IN (
                   SELECT file_year FROM lines WHERE reason IN ('field_count', 'bad_number')
               ) THEN 'malformed_line'
               WHEN co_ano IN (SELECT file_year FROM lines WHERE reason = 'wrong_year')
                   THEN 'wrong_year'
               ELSE 'loaded'
           END AS status
    FROM range(2006, 2016) y (co_ano)
), loaded AS (
    SELECT co_ano FROM years WHERE status = 'loaded'
), stored AS (
    SELECT * FROM f_trading ANTI JOIN loaded USING (co_ano)
    UNION ALL BY NAME
    SELECT * FROM ${fact_from_lines} SEMI JOIN loaded USING (co_ano)
)
SELECT co_ano, status, count(co_ncm) AS fact_rows,
       coalesce(sum(vl_fob_expo), 0) AS exports, coalesce(sum(vl_fob_impo), 0) AS imports
FROM years LEFT JOIN stored USING (co_ano)
GROUP BY ALL
