-- Totals for every setting of the state and year filters.
SELECT state_filter, co_ano AS year_filter,
       sum(exported) AS exports, sum(imported) AS imports, exports - imports AS balance
FROM ${filled_fact} JOIN ${state_filters} USING (sg_uf_ncm)
GROUP BY state_filter, ROLLUP (co_ano)
