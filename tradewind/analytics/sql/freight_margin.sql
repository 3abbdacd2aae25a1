-- Freight and insurance against the value of the goods.
SELECT co_ano, co_pais, co_via,
       sum(vl_fob)::DECIMAL(38, 9) AS goods, sum(vl_frete)::DECIMAL(38, 9) AS freight,
       coalesce(sum(vl_seguro), 0)::DECIMAL(38, 9) AS insurance,
       goods + freight + insurance AS landed_value, (freight + insurance) / goods AS margin
FROM import_flows
WHERE co_ano IS NOT NULL AND co_pais IS NOT NULL AND vl_frete IS NOT NULL AND vl_fob > 0
GROUP BY co_ano, co_pais, co_via
