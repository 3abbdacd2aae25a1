-- Yearly totals after every year of the source rows has been replaced.
SELECT co_ano, count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM (
    SELECT * FROM ${filled_fact} WHERE co_ano NOT IN (SELECT file_year FROM ${flows})
    UNION ALL
    SELECT * EXCLUDE (file_year) FROM ${fact_per_file} WHERE file_year = co_ano
)
GROUP BY ALL
