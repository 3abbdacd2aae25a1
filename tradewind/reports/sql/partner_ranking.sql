-- The yearly league table of export partners.
WITH ranked AS (
    SELECT co_ano, cod_pais, sum(exported) AS exports, (row_number() OVER league)::INT AS place,
           sum(exports) OVER league AS so_far,
           nullif(sum(exports) OVER (PARTITION BY co_ano), 0) AS whole
    FROM ${filled_fact}
    GROUP BY co_ano, cod_pais
    WINDOW league AS (PARTITION BY co_ano ORDER BY sum(exported) DESC, cod_pais)
)
SELECT r.co_ano, r.cod_pais, no_pais, r.exports, r.place, r.exports / r.whole AS share,
       r.so_far / r.whole AS cumulative_share, last_year.place AS prior_place
FROM ranked r
LEFT JOIN ranked last_year ON last_year.cod_pais = r.cod_pais AND last_year.co_ano = r.co_ano - 1
LEFT JOIN d_country ON co_pais = r.cod_pais
