-- The balance between each state and partner over the years.
WITH years AS (
    SELECT sg_uf_ncm, cod_pais, co_ano, sum(exported - imported) AS balance,
           sum(balance) OVER (PARTITION BY sg_uf_ncm, cod_pais ORDER BY co_ano) AS running_balance,
           co_ano
           - row_number() OVER (PARTITION BY sg_uf_ncm, cod_pais, balance < 0 ORDER BY co_ano)
               AS run
    FROM ${filled_fact}
    GROUP BY sg_uf_ncm, cod_pais, co_ano
)
SELECT * EXCLUDE (run), if(balance < 0, row_number() OVER streak, 0) AS deficit_years
FROM years
WINDOW streak AS (PARTITION BY sg_uf_ncm, cod_pais, balance < 0, run ORDER BY co_ano)
