-- Exports per year and partner name.
SELECT co_ano, no_pais, sum(vl_fob_expo) AS expo FROM ${join_country} GROUP BY ALL
