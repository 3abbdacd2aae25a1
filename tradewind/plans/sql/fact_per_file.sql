-- Source rows with full keys, summed per key and file year.
SELECT file_year, co_ano, co_ncm, sg_uf_ncm, co_pais AS cod_pais,
       coalesce(sum(vl_fob) FILTER (flow = 'EXP'), 0)::DECIMAL(38, 9) AS vl_fob_expo,
       coalesce(sum(vl_fob) FILTER (flow = 'IMP'), 0)::DECIMAL(38, 9) AS vl_fob_impo
FROM ${flows}
WHERE COLUMNS(['co_ano', 'co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL
GROUP BY ALL
