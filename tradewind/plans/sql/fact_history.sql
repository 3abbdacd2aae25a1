-- Each key's runs of consecutive releases with equal sums.
WITH calendar AS (
    SELECT file_year AS co_ano, release_date,
           row_number() OVER by_date AS release_no, lead(release_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT file_year, release_date FROM flow_releases)
    WINDOW by_date AS (PARTITION BY file_year ORDER BY release_date)
), runs AS (
    SELECT *,
           release_no - row_number() OVER (
               PARTITION BY co_ano, co_ncm, sg_uf_ncm, cod_pais, vl_fob_expo, vl_fob_impo
               ORDER BY release_no
           ) AS run
    FROM ${fact_per_release} JOIN calendar USING (co_ano, release_date)
)
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais, vl_fob_expo, vl_fob_impo,
       min(release_date) AS valid_from, last(next_date ORDER BY release_no) AS valid_to
FROM runs
GROUP BY co_ano, co_ncm, sg_uf_ncm, cod_pais, vl_fob_expo, vl_fob_impo, run
