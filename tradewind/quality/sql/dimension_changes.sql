-- The entries in which the newest code lists differ from the stored dimensions.
WITH stored AS (
    SELECT 'd_country' AS table_name, co_pais::VARCHAR AS code, column_name, cell_value
    FROM d_country UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (no_pais, no_pais_ing))
    UNION ALL
    SELECT 'd_state', sg_uf, column_name, cell_value
    FROM d_state UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (no_uf, no_regiao))
    UNION ALL
    SELECT 'd_ncm', co_ncm, column_name, cell_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM d_ncm)
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (co_ncm))))
    UNION ALL
    SELECT 'd_sh', co_sh6, column_name, cell_value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM d_sh)
    UNPIVOT INCLUDE NULLS (cell_value FOR column_name IN (COLUMNS(* EXCLUDE (co_sh6))))
), changes AS (
    SELECT table_name, code,
           CASE WHEN stored.code IS NULL THEN 'added'
                WHEN fresh.code IS NULL THEN 'retired'
                WHEN stored.cell_value IS DISTINCT FROM fresh.cell_value THEN 'changed'
           END AS change,
           column_name
    FROM stored FULL JOIN ${refresh_dimensions} fresh USING (table_name, code, column_name)
), entries AS (
    SELECT table_name, code, change,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (change = 'changed')
               AS changed_columns
    FROM changes
    WHERE change IS NOT NULL
    GROUP BY ALL
), coded AS (
    SELECT unnest(['d_country', 'd_state', 'd_ncm', 'd_sh']) AS table_name,
           unnest([cod_pais::VARCHAR, sg_uf_ncm, co_ncm::VARCHAR, co_sh6::VARCHAR]) AS code,
           exported, imported
    FROM ${filled_fact} LEFT JOIN d_ncm USING (co_ncm)
)
SELECT table_name, code, change, changed_columns, count(exported) AS fact_rows,
       coalesce(sum(exported), 0) AS exports, coalesce(sum(imported), 0) AS imports
FROM entries LEFT JOIN coded USING (table_name, code)
GROUP BY ALL
