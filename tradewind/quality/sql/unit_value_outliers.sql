-- Rows priced over ten times above or below their product's median.
SELECT flow, co_ano, co_mes, co_ncm, sg_uf_ncm, co_pais, vl_fob, kg_liquido,
       vl_fob::DOUBLE / kg_liquido AS unit_value, median(unit_value) OVER product AS median_value
FROM ${flows}
WHERE co_ano IS NOT NULL AND co_ncm IS NOT NULL AND vl_fob > 0 AND kg_liquido > 0
WINDOW product AS (PARTITION BY flow, co_ano, co_ncm)
QUALIFY count(*) OVER product >= 5
    AND (unit_value > 10 * median_value OR median_value > 10 * unit_value)
