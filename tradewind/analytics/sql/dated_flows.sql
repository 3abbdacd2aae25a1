-- The source rows that have a real month, with their chapter and a running month number.
SELECT flow, co_pais, co_sh2, co_ano, co_mes, 12 * co_ano + co_mes AS month_no,
       coalesce(vl_fob, 0)::DECIMAL(38, 9) AS amount
FROM ${flows} LEFT JOIN ${classified_products} USING (co_ncm)
WHERE co_ano IS NOT NULL AND co_mes BETWEEN 1 AND 12
