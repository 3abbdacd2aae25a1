-- The ten largest short product labels per setting of the state filter and flow.
SELECT state_filter, flow, (row_number() OVER chart)::INT AS place,
       short_por AS no_sh6_por, sum(amount) AS trade_value
FROM ${fact_by_flow}
JOIN ${state_filters} USING (sg_uf_ncm)
LEFT JOIN ${classified_products} USING (co_ncm)
GROUP BY state_filter, flow, short_por
HAVING trade_value > 0
WINDOW chart AS (PARTITION BY state_filter, flow ORDER BY sum(amount) DESC, short_por)
QUALIFY place <= 10
