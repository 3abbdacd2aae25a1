-- The new list of countries and its use.
SELECT entry['co_pais']::BIGINT AS co_pais,
       entry['no_pais'] AS no_pais, entry['no_pais_ing'] AS no_pais_ing, count(co_ano) AS fact_rows
FROM ${new_dimension_entries} LEFT JOIN f_trading ON cod_pais = entry['co_pais']::BIGINT
WHERE table_name = 'd_country'
GROUP BY ALL
