-- The ten largest chapter labels per setting of the state filter, year and flow.
SELECT state_filter, co_ano, flow, (row_number() OVER chart)::INT AS place,
       chapter_ing AS no_sh2_ing, sum(amount) AS trade_value
FROM ${fact_by_flow}
JOIN ${state_filters} USING (sg_uf_ncm)
LEFT JOIN ${classified_products} USING (co_ncm)
GROUP BY state_filter, co_ano, flow, chapter_ing
HAVING trade_value > 0
WINDOW chart AS (PARTITION BY state_filter, co_ano, flow ORDER BY sum(amount) DESC, chapter_ing)
QUALIFY place <= 10
