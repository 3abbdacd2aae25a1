-- Each state's exports beside what national and product growth would have given.
WITH sums AS (
    SELECT co_ano, sg_uf_ncm, co_ncm, sum(vl_fob_expo) AS sold
    FROM f_trading GROUP BY ALL HAVING sold > 0
), states AS (
    SELECT co_ano, sg_uf_ncm, sum(sold) AS sold FROM sums GROUP BY ALL
), products AS (
    SELECT co_ano, co_ncm, sum(sold) AS sold FROM sums GROUP BY ALL
), country AS (
    SELECT co_ano, sum(sold) AS sold FROM sums GROUP BY ALL
)
SELECT s.co_ano + 1 AS co_ano, s.sg_uf_ncm, sum(s.sold) AS prior_exports,
       coalesce(max(state_now.sold), 0) AS exports,
       sum(s.sold * (coalesce(country_now.sold, 0) / country_then.sold)) AS at_national_growth,
       sum(s.sold * (coalesce(product_now.sold, 0) / product_then.sold)) AS at_product_growth
FROM sums s
JOIN country country_then ON country_then.co_ano = s.co_ano
JOIN products product_then ON product_then.co_ano = s.co_ano AND product_then.co_ncm = s.co_ncm
LEFT JOIN country country_now ON country_now.co_ano = s.co_ano + 1
LEFT JOIN products product_now
    ON product_now.co_ano = s.co_ano + 1 AND product_now.co_ncm = s.co_ncm
LEFT JOIN states state_now ON state_now.co_ano = s.co_ano + 1 AND state_now.sg_uf_ncm = s.sg_uf_ncm
WHERE s.co_ano + 1 IN (SELECT co_ano FROM f_trading)
GROUP BY ALL
