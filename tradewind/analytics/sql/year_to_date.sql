-- Trade with each partner so far in the year, and in the same months of the year before.
WITH dated AS (
    SELECT flow, co_pais, co_ano, co_mes, sum(amount) AS amount
    FROM ${dated_flows} WHERE co_pais IS NOT NULL GROUP BY ALL
)
SELECT s.flow, s.co_pais, m.co_ano, m.co_mes,
       coalesce(sum(amount) FILTER (d.co_ano = m.co_ano), 0) AS ytd_value,
       coalesce(sum(amount) FILTER (d.co_ano = m.co_ano - 1), 0) AS prior_ytd_value,
       if(prior_ytd_value > 0, (ytd_value - prior_ytd_value) / prior_ytd_value, NULL) AS growth
FROM (SELECT DISTINCT flow, co_pais FROM dated) s
JOIN (SELECT DISTINCT co_ano, co_mes FROM dated) m ON true
LEFT JOIN dated d ON d.flow = s.flow AND d.co_pais = s.co_pais AND d.co_mes <= m.co_mes
GROUP BY s.flow, s.co_pais, m.co_ano, m.co_mes
