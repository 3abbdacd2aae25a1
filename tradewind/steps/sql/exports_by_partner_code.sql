-- Exports per year and partner code.
SELECT co_ano, cod_pais, sum(vl_fob_expo) AS expo FROM f_trading GROUP BY ALL
