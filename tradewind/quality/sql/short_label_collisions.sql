-- Short labels that several traded subheadings share.
WITH traded AS (
    SELECT short_por AS short_label, co_sh6, co_sh2, sum(exported) AS sold
    FROM ${filled_fact} JOIN ${classified_products} USING (co_ncm)
    WHERE no_sh6_por IS NOT NULL
    GROUP BY ALL
)
SELECT short_label, count(*) AS subheadings, count(DISTINCT co_sh2) AS chapters,
       sum(sold) AS exports,
       first(co_sh6 ORDER BY sold DESC, co_sh6) AS main_sh6, max(sold) AS main_exports
FROM traded
GROUP BY ALL
HAVING subheadings > 1
