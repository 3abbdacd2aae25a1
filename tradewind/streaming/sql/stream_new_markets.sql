-- The first month of each market that had no exports before 2020.
SELECT co_ncm, co_pais, co_ano AS first_year, co_mes AS first_month,
       sum(vl_fob)::DECIMAL(38, 9) AS first_value
FROM export_flows
ANTI JOIN (
    SELECT co_ncm, cod_pais AS co_pais FROM f_trading WHERE co_ano < 2020 AND vl_fob_expo > 0
) USING (co_ncm, co_pais)
WHERE list_count([co_ano, co_ncm, co_pais]) = 3 AND co_mes BETWEEN 1 AND 12 AND vl_fob > 0
GROUP BY co_ncm, co_pais, co_ano, co_mes
QUALIFY row_number() OVER (PARTITION BY co_ncm, co_pais ORDER BY co_ano, co_mes) = 1
