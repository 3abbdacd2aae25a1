-- Fact rows with the number of clauses in their description.
SELECT f_trading.*, len(string_split(no_sh6_por, ',')) AS clauses
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm)
