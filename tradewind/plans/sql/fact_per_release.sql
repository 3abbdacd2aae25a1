-- The fact rows of every release.
SELECT file_year AS co_ano, co_ncm, sg_uf_ncm, co_pais AS cod_pais,
       coalesce(sum(vl_fob) FILTER (flow = 'EXP'), 0)::DECIMAL(38, 9) AS vl_fob_expo,
       coalesce(sum(vl_fob) FILTER (flow = 'IMP'), 0)::DECIMAL(38, 9) AS vl_fob_impo,
       release_date
FROM (SELECT DISTINCT ON (row_id) * FROM flow_releases)
WHERE COLUMNS(['co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL
GROUP BY ALL
