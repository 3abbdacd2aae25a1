-- All source rows summed to fact rows.
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais,
       sum(vl_fob_expo) AS vl_fob_expo, sum(vl_fob_impo) AS vl_fob_impo
FROM ${fact_per_file}
GROUP BY ALL
