-- Fact rows with the chapter label that charts show.
SELECT f_trading.*, co_sh2, chapter_por AS no_sh2_por, chapter_ing AS no_sh2_ing
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm)
