-- One state's trade by year, partner and chapter.
SELECT co_ano, no_pais, co_sh2,
       sum(exported) AS exports, sum(imported) AS imports, sum(exported - imported) AS balance
FROM ${filled_fact}
JOIN d_state ON sg_uf = sg_uf_ncm AND sg_uf = 'KA'
LEFT JOIN d_country ON co_pais = cod_pais
LEFT JOIN ${classified_products} USING (co_ncm)
GROUP BY ALL
