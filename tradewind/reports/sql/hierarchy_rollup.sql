-- Trade at each level of the product hierarchy.
SELECT CASE grouping(co_sh2, co_sh4, co_sh6)
           WHEN 0 THEN 'sh6' WHEN 1 THEN 'sh4' WHEN 3 THEN 'sh2' ELSE 'total'
       END AS sh_level,
       co_sh2, co_sh4, co_sh6,
       sum(exported) AS exports, sum(imported) AS imports, sum(exported - imported) AS balance
FROM ${filled_fact} LEFT JOIN ${classified_products} USING (co_ncm)
GROUP BY ROLLUP (co_sh2, co_sh4, co_sh6)
HAVING count(*) > 0
