-- What each table holds after the monthly refresh of 2026.
SELECT 'f_trading' AS table_name, 2026::BIGINT AS load_year,
       count(*) FILTER (co_ano = 2026) AS rows_loaded, count(*) AS rows_stored,
       coalesce(sum(vl_fob_expo), 0) AS exports, coalesce(sum(vl_fob_impo), 0) AS imports
FROM (
    SELECT * FROM f_trading WHERE co_ano <> 2026
    UNION ALL BY NAME
    SELECT * FROM ${fact_from_lines} WHERE co_ano = 2026
)
UNION ALL
SELECT table_name, 2026, count(*), count(*), NULL, NULL
FROM ${new_dimension_entries}
GROUP BY table_name
