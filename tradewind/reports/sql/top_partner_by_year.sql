-- Each year's largest export partner by name.
SELECT co_ano, no_pais, sum(vl_fob_expo) AS expo,
       expo / nullif(sum(expo) OVER (PARTITION BY co_ano), 0) AS share
FROM f_trading LEFT JOIN d_country ON co_pais = cod_pais
GROUP BY co_ano, no_pais
QUALIFY row_number() OVER (PARTITION BY co_ano ORDER BY expo DESC, no_pais) = 1
