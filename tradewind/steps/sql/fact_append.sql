-- Yearly totals of the stored and the appended rows together.
SELECT co_ano, count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM (SELECT * FROM ${filled_fact} UNION ALL SELECT * FROM ${build_fact})
GROUP BY ALL
