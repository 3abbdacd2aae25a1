-- Totals per year, state and partner.
SELECT co_ano, sg_uf_ncm, cod_pais,
       count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM ${filled_fact}
GROUP BY ALL
