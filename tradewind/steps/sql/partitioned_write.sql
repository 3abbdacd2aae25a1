-- Each year lies in a folder of its own.
SELECT 'co_ano=' || co_ano AS folder, co_ano,
       count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM ${filled_fact}
GROUP BY ALL
