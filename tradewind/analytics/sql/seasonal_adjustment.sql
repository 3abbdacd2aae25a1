-- Monthly trade per chapter over its seasonal factor, 2020 to 2025.
WITH dated AS (
    SELECT * FROM ${dated_flows} WHERE co_ano BETWEEN 2020 AND 2025 AND co_sh2 IS NOT NULL
), grid AS (
    SELECT flow, co_sh2, unnest(range(72)) AS step FROM (SELECT DISTINCT flow, co_sh2 FROM dated)
), months AS (
    SELECT flow, co_sh2, co_ano, co_mes, coalesce(sum(amount), 0) AS trade_value,
           (
               2 * sum(trade_value) OVER (series ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
               - lag(trade_value, 6) OVER series - lead(trade_value, 6) OVER series
           ) / 24 AS trend
    FROM (SELECT *, 2020 + step // 12 AS co_ano, step % 12 + 1 AS co_mes FROM grid)
    LEFT JOIN dated USING (flow, co_sh2, co_ano, co_mes)
    GROUP BY flow, co_sh2, co_ano, co_mes
    WINDOW series AS (PARTITION BY flow, co_sh2 ORDER BY co_ano, co_mes)
)
SELECT * EXCLUDE (trend),
       avg(if(trend > 0, trade_value / trend, NULL)) OVER (PARTITION BY flow, co_sh2, co_mes)
           AS seasonal_factor,
       if(seasonal_factor > 0, trade_value / seasonal_factor, NULL) AS adjusted_value
FROM months
