-- The trade whose chapter differs between the stored and the newest code lists.
SELECT co_ano, stored.co_sh2 AS old_sh2, fresh.co_sh2 AS new_sh2,
       count(DISTINCT co_ncm) AS products, count(*) AS fact_rows,
       sum(exported) AS exports, sum(imported) AS imports
FROM ${filled_fact}
LEFT JOIN ${classified_products} stored USING (co_ncm)
LEFT JOIN ${new_product_chapters} fresh USING (co_ncm)
WHERE stored.co_sh2 IS DISTINCT FROM fresh.co_sh2
GROUP BY ALL
