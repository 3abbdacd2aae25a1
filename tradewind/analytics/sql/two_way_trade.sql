-- The share of trade with each partner that is matched product by product.
WITH products AS (
    SELECT co_ano, cod_pais, co_ncm,
           greatest(sum(exported), 0) AS sold, greatest(sum(imported), 0) AS bought
    FROM ${filled_fact}
    GROUP BY ALL
)
SELECT co_ano, cod_pais, sum(sold + bought) AS total_trade,
       sum(2 * least(sold, bought)) AS matched_trade,
       count(*) FILTER (sold > 0 AND bought > 0) AS two_way_products,
       matched_trade / nullif(total_trade, 0) AS two_way_share
FROM products
GROUP BY co_ano, cod_pais
