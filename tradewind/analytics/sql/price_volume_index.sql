-- Each chapter's yearly price and volume index.
WITH years AS (
    SELECT flow, co_ano, co_ncm, sum(vl_fob) AS amount, sum(kg_liquido) AS kg
    FROM ${flows} WHERE vl_fob > 0 AND kg_liquido > 0 GROUP BY ALL
)
SELECT y.flow, co_sh2, y.co_ano, count(*) AS products,
       sum(y.amount / y.kg * p.kg) / sum(p.amount) AS price_index,
       sum(y.amount) / sum(p.amount) / price_index AS volume_index
FROM years y
JOIN years p ON p.flow = y.flow AND p.co_ncm = y.co_ncm AND p.co_ano = y.co_ano - 1
LEFT JOIN ${classified_products} c ON c.co_ncm = y.co_ncm
GROUP BY y.flow, co_sh2, y.co_ano
