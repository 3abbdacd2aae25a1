-- Each traded partner's name in the stored and in the new list.
SELECT cod_pais, count(*) AS fact_rows, stored.no_pais AS old_name, fresh.no_pais AS new_name
FROM f_trading
LEFT JOIN d_country stored ON stored.co_pais = cod_pais
LEFT JOIN ${dim_country} fresh ON fresh.co_pais = cod_pais
GROUP BY ALL
