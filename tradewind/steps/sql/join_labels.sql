-- Fact rows with their chapter's names and labels.
SELECT f_trading.*, co_sh2, no_sh2_por, no_sh2_ing, no_sh2_curto_por, no_sh2_curto_ing
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm) LEFT JOIN sh2_labels USING (co_sh2)
