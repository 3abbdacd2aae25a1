-- Each year's exports, partner concentration and top partner.
WITH codes AS (
    SELECT co_ano, co_pais, coalesce(sum(vl_fob), 0)::DECIMAL(38, 9) AS sold
    FROM export_flows
    WHERE COLUMNS(['co_ano', 'co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT co_ano, no_pais, sum(sold) AS most
    FROM codes LEFT JOIN d_country USING (co_pais)
    GROUP BY co_ano, no_pais
    QUALIFY row_number() OVER (PARTITION BY co_ano ORDER BY most DESC, no_pais) = 1
)
SELECT co_ano, sum(sold) AS exports,
       round(10000 * sum(sold::DOUBLE ** 2) / nullif(exports, 0)::DOUBLE ** 2) AS hhi,
       no_pais AS top_partner, most / nullif(exports, 0) AS top_share
FROM codes JOIN leaders USING (co_ano)
GROUP BY co_ano, no_pais, most
