-- Totals for every subset of year, region, partner and chapter.
SELECT grouping(co_ano, no_regiao, no_pais, co_sh2)::INT AS rolled_up,
       co_ano, no_regiao, no_pais, co_sh2,
       count(*) AS fact_rows, sum(exported) AS exports, sum(imported) AS imports
FROM ${filled_fact}
LEFT JOIN d_state ON sg_uf = sg_uf_ncm
LEFT JOIN d_country ON co_pais = cod_pais
LEFT JOIN ${classified_products} USING (co_ncm)
GROUP BY CUBE (co_ano, no_regiao, no_pais, co_sh2)
HAVING fact_rows > 0
