-- The new product hierarchy and its use.
SELECT entry['co_sh6']::BIGINT AS co_sh6,
       entry['no_sh6_por'] AS no_sh6_por, entry['no_sh6_ing'] AS no_sh6_ing,
       entry['co_sh4']::BIGINT AS co_sh4,
       entry['no_sh4_por'] AS no_sh4_por, entry['no_sh4_ing'] AS no_sh4_ing,
       entry['co_sh2']::BIGINT AS co_sh2,
       entry['no_sh2_por'] AS no_sh2_por, entry['no_sh2_ing'] AS no_sh2_ing,
       count(co_ano) AS fact_rows
FROM ${new_dimension_entries} LEFT JOIN ${join_product} f ON f.co_sh6 = entry['co_sh6']::BIGINT
WHERE table_name = 'd_sh'
GROUP BY ALL
