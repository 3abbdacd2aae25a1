-- Each year's concentration of exports over partner codes.
SELECT co_ano, round(10000 * sum(sold::DOUBLE ** 2) / nullif(sum(sold), 0)::DOUBLE ** 2) AS hhi
FROM (SELECT co_ano, cod_pais, sum(vl_fob_expo) AS sold FROM f_trading GROUP BY ALL)
GROUP BY ALL
