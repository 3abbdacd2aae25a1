-- The source rows with all four keys.
SELECT flow, co_ano, co_ncm, sg_uf_ncm, co_pais, vl_fob
FROM ${flows}
WHERE COLUMNS(['co_ano', 'co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL
