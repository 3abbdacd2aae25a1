-- Trade per month, region and chapter label.
SELECT co_ano, co_mes, no_regiao, chapter_por AS no_sh2_por,
       coalesce(sum(vl_fob) FILTER (flow = 'EXP'), 0)::DECIMAL(38, 9) AS exports,
       coalesce(sum(vl_fob) FILTER (flow = 'IMP'), 0)::DECIMAL(38, 9) AS imports,
       exports - imports AS balance
FROM ${flows}
LEFT JOIN d_state ON sg_uf = sg_uf_ncm
LEFT JOIN ${classified_products} USING (co_ncm)
WHERE COLUMNS(['co_ano', 'co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL AND co_mes BETWEEN 1 AND 12
GROUP BY co_ano, co_mes, no_regiao, chapter_por
