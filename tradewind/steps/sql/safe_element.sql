-- Fact rows with the second clause of their description.
SELECT f_trading.*,
       regexp_replace(string_split(no_sh6_por, ',')[2], edge_space, '', 'g') AS qualifier
FROM f_trading LEFT JOIN ${classified_products} USING (co_ncm)
