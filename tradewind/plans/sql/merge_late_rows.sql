-- The keys that late rows touch, with their sums after the merge.
WITH amounts AS (
    SELECT *, false AS late FROM f_trading
    UNION ALL BY NAME
    SELECT *, true AS late FROM ${fact_per_file} WHERE co_ano < file_year
)
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais,
       sum(vl_fob_expo) AS vl_fob_expo, sum(vl_fob_impo) AS vl_fob_impo,
       if(bool_and(late), 'inserted', 'updated') AS action
FROM amounts
GROUP BY ALL
HAVING bool_or(late)
