-- The fact with 2025 replaced by a fresh pull.
SELECT * FROM f_trading WHERE co_ano <> 2025
UNION ALL BY NAME
SELECT * EXCLUDE (file_year) FROM ${fact_per_file} WHERE file_year = 2025 AND co_ano = 2025
