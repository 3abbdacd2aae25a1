-- The new list of products and its use.
SELECT entry['co_ncm']::BIGINT AS co_ncm, entry['co_sh6']::BIGINT AS co_sh6,
       entry['no_ncm_por'] AS no_ncm_por, entry['no_ncm_ing'] AS no_ncm_ing,
       count(co_ano) AS fact_rows
FROM ${new_dimension_entries} LEFT JOIN f_trading f ON f.co_ncm = entry['co_ncm']::BIGINT
WHERE table_name = 'd_ncm'
GROUP BY ALL
