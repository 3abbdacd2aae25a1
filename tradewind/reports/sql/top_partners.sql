-- The ten largest partners per setting of the state filter and flow.
SELECT state_filter, flow, (row_number() OVER chart)::INT AS place,
       no_pais, sum(amount) AS trade_value
FROM ${fact_by_flow}
JOIN ${state_filters} USING (sg_uf_ncm)
LEFT JOIN d_country ON co_pais = cod_pais
GROUP BY state_filter, flow, no_pais
HAVING trade_value > 0
WINDOW chart AS (PARTITION BY state_filter, flow ORDER BY sum(amount) DESC, no_pais)
QUALIFY place <= 10
