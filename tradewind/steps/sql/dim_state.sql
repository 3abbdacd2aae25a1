-- The new list of states and its use.
SELECT entry['sg_uf'] AS sg_uf,
       entry['no_uf'] AS no_uf, entry['no_regiao'] AS no_regiao, count(co_ano) AS fact_rows
FROM ${new_dimension_entries} LEFT JOIN f_trading ON sg_uf_ncm = entry['sg_uf']
WHERE table_name = 'd_state'
GROUP BY ALL
