-- Fact rows with their product's subheading.
SELECT f_trading.*, co_sh6 FROM f_trading LEFT JOIN d_ncm USING (co_ncm)
