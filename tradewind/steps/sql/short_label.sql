-- Fact rows with their short subheading labels.
SELECT f_trading.*, short_por AS no_sh6_por, short_ing AS no_sh6_ing
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm)
