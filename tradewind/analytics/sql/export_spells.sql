-- Each lane's runs of consecutive loaded years with exports.
WITH years AS (
    SELECT co_ano, row_number() OVER (ORDER BY co_ano) AS year_no FROM f_trading GROUP BY co_ano
), runs AS (
    SELECT *,
           year_no - row_number() OVER (PARTITION BY co_ncm, sg_uf_ncm, cod_pais ORDER BY co_ano)
               AS run
    FROM ${active_lanes} JOIN years USING (co_ano)
)
SELECT co_ncm, sg_uf_ncm, cod_pais, min(co_ano) AS first_year, max(co_ano) AS last_year,
       count(*) AS spell_years, sum(exports) AS exports,
       last_year = (SELECT max(co_ano) FROM years) AS ongoing
FROM runs
GROUP BY co_ncm, sg_uf_ncm, cod_pais, run
