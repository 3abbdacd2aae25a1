-- The years in which a heading's largest export market changed.
WITH markets AS (
    SELECT co_sh4, co_ano, cod_pais, sum(exported) AS sold
    FROM ${filled_fact} JOIN ${classified_products} USING (co_ncm)
    WHERE co_sh4 IS NOT NULL
    GROUP BY ALL
), leaders AS (
    SELECT DISTINCT ON (co_sh4, co_ano) * FROM markets WHERE sold > 0 ORDER BY sold DESC, cod_pais
)
SELECT n.co_sh4, n.co_ano, o.cod_pais AS old_leader, n.cod_pais AS new_leader,
       n.sold AS new_leader_exports, coalesce(m.sold, 0) AS old_leader_exports
FROM leaders n
JOIN leaders o ON o.co_sh4 = n.co_sh4 AND o.co_ano = n.co_ano - 1 AND o.cod_pais <> n.cod_pais
LEFT JOIN markets m ON m.co_sh4 = n.co_sh4 AND m.co_ano = n.co_ano AND m.cod_pais = o.cod_pais
