-- Each year beside the one before, per setting of the state filter.
WITH years AS (
    SELECT state_filter, co_ano, sum(exported) AS exports, sum(imported) AS imports
    FROM ${filled_fact} JOIN ${state_filters} USING (sg_uf_ncm)
    GROUP BY ALL
)
SELECT y.*, p.exports AS prior_exports, p.imports AS prior_imports,
       (y.exports - p.exports) / nullif(p.exports, 0) AS export_growth,
       (y.imports - p.imports) / nullif(p.imports, 0) AS import_growth
FROM years y
LEFT JOIN years p ON p.state_filter IS NOT DISTINCT FROM y.state_filter AND p.co_ano = y.co_ano - 1
