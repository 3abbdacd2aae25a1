-- Each state's trade by transport mode.
WITH offices AS (
    SELECT flow, co_ano, sg_uf_ncm, co_via, co_urf,
           coalesce(sum(vl_fob), 0)::DECIMAL(38, 9) AS amount, coalesce(sum(kg_liquido), 0) AS kg
    FROM ${flows}
    WHERE co_ano IS NOT NULL AND sg_uf_ncm IS NOT NULL
    GROUP BY ALL
)
SELECT flow, co_ano, sg_uf_ncm, co_via, sum(amount) AS trade_value, sum(kg)::BIGINT AS weight_kg,
       trade_value / nullif(sum(trade_value) OVER (PARTITION BY flow, co_ano, sg_uf_ncm), 0)
           AS value_share,
       first(co_urf ORDER BY co_urf IS NULL, amount DESC, co_urf) AS main_office
FROM offices
GROUP BY flow, co_ano, sg_uf_ncm, co_via
