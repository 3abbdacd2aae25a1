-- Each stored year's repeats, odd measures and gap to the year before.
SELECT co_ano, count(*) AS fact_rows,
       count(*) FILTER (occurrence = 2) AS repeated_keys,
       count(*) FILTER (occurrence > 1) AS surplus_rows,
       count(*) FILTER (vl_fob_expo IS NULL OR vl_fob_impo IS NULL) AS null_rows,
       count(*) FILTER (vl_fob_expo < 0 OR vl_fob_impo < 0) AS negative_rows,
       count(*) FILTER (co_ano IS NULL OR co_ncm IS NULL OR sg_uf_ncm IS NULL OR cod_pais IS NULL)
           AS null_key_rows,
       coalesce(co_ano - lag(co_ano) OVER (ORDER BY co_ano) - 1, 0) AS years_missing_before
FROM (
    SELECT *, row_number() OVER (PARTITION BY co_ano, co_ncm, sg_uf_ncm, cod_pais) AS occurrence
    FROM f_trading
)
GROUP BY co_ano
