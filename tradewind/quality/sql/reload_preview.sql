-- The stored fact against a fresh pull, key by key.
WITH stored AS (
    SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais, sum(exported) AS exported, sum(imported) AS imported
    FROM ${filled_fact}
    WHERE co_ano IN (SELECT file_year FROM ${flows})
    GROUP BY ALL
), pulled AS (
    SELECT * FROM ${fact_per_file} WHERE co_ano = file_year
)
SELECT co_ano,
       CASE WHEN exported IS NULL THEN 'inserted'
            WHEN vl_fob_expo IS NULL THEN 'deleted'
            WHEN exported <> vl_fob_expo OR imported <> vl_fob_impo THEN 'changed'
            ELSE 'unchanged' END AS outcome,
       count(*) AS fact_keys,
       coalesce(sum(exported), 0) AS old_exports, coalesce(sum(vl_fob_expo), 0) AS new_exports,
       coalesce(sum(imported), 0) AS old_imports, coalesce(sum(vl_fob_impo), 0) AS new_imports
FROM stored FULL JOIN pulled USING (co_ano, co_ncm, sg_uf_ncm, cod_pais)
GROUP BY ALL
