-- The years in which a lane's exports are positive.
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais, sum(vl_fob_expo) AS exports
FROM f_trading
GROUP BY ALL
HAVING exports > 0
