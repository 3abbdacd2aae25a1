-- Monthly trade per chapter with its twelve-month total.
WITH dated AS MATERIALIZED ${dated_flows}
SELECT s.flow, s.co_sh2, m.co_ano, m.co_mes, coalesce(sum(amount), 0) AS trade_value,
       sum(trade_value) OVER (series RANGE 11 PRECEDING) AS rolling_12,
       sum(trade_value) OVER (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_before
FROM (SELECT DISTINCT flow, co_sh2 FROM dated) s
JOIN (SELECT DISTINCT co_ano, co_mes, month_no FROM dated) m ON true
LEFT JOIN dated d
    ON d.flow = s.flow AND d.co_sh2 IS NOT DISTINCT FROM s.co_sh2 AND d.month_no = m.month_no
GROUP BY s.flow, s.co_sh2, m.co_ano, m.co_mes, m.month_no
WINDOW series AS (PARTITION BY s.flow, s.co_sh2 ORDER BY m.month_no)
