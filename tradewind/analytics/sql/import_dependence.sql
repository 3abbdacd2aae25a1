-- The largest suppliers' hold on each product's imports.
WITH products AS (
    SELECT co_ano, co_ncm, count(*) AS suppliers, sum(bought) AS imports,
           first(cod_pais ORDER BY bought DESC, cod_pais) AS top_supplier,
           list(bought ORDER BY bought DESC) AS amounts
    FROM (SELECT co_ano, co_ncm, cod_pais, sum(vl_fob_impo) AS bought FROM f_trading GROUP BY ALL)
    WHERE bought > 0
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts),
       amounts[1] / imports AS top_share, list_sum(amounts[1:3]) / imports AS top3_share,
       list_sum([(100 * (amount / imports)) ** 2 FOR amount IN amounts]) AS hhi
FROM products
