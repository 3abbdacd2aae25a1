-- The years that remain after deleting 2009 and 2015.
SELECT co_ano, count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM ${filled_fact}
WHERE co_ano NOT IN (2009, 2015)
GROUP BY ALL
