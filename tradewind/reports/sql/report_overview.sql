-- The first page for the state VO, 2023 to 2025 against 2020 to 2022, with five bars to a chart.
WITH named AS (
    SELECT * FROM ${trading_enriched} WHERE co_ano BETWEEN 2020 AND 2025
), flows AS (
    SELECT *, 'EXP' AS flow, coalesce(vl_fob_expo, 0) AS amount FROM named
    UNION ALL
    SELECT *, 'IMP', coalesce(vl_fob_impo, 0) FROM named
), entries AS (
    SELECT flow, 'map' AS chart, geo_uf AS label, co_ano, amount FROM flows
    UNION ALL SELECT flow, 'partner', no_pais, co_ano, amount FROM flows WHERE sg_uf = 'VO'
    UNION ALL SELECT flow, 'product', no_sh6_por, co_ano, amount FROM flows WHERE sg_uf = 'VO'
    UNION ALL SELECT flow, 'total', NULL, co_ano, amount FROM flows WHERE sg_uf = 'VO'
    UNION ALL SELECT unnest(['EXP', 'IMP']), 'total', NULL, 2023, 0
), bars AS (
    SELECT flow, chart, label,
           sum(amount) FILTER (co_ano >= 2023) AS trade_value,
           sum(amount) FILTER (co_ano < 2023) AS prior_value
    FROM entries
    GROUP BY ALL
)
SELECT flow, chart,
       row_number() OVER (PARTITION BY flow, chart ORDER BY trade_value DESC, label NULLS LAST)::INT
           AS place,
       label, trade_value, prior_value
FROM bars
WHERE trade_value IS NOT NULL
QUALIFY chart IN ('total', 'map') OR (trade_value > 0 AND place <= 5)
