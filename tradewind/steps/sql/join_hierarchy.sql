-- Fact rows with their place in the hierarchy.
SELECT f_trading.*, co_sh6, co_sh4, co_sh2
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm)
