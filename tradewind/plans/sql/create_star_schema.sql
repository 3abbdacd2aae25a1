-- Every column of the star schema with its type and counts.
WITH tables AS (
    SELECT 'f_trading' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM f_trading
    UNION ALL BY NAME
    SELECT 'd_country' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM d_country
    UNION ALL BY NAME
    SELECT 'd_state' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM d_state
    UNION ALL BY NAME
    SELECT 'd_ncm' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM d_ncm
    UNION ALL BY NAME
    SELECT 'd_sh' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM d_sh
    UNION ALL BY NAME
    SELECT 'sh2_labels' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM sh2_labels
), filled AS (
    UNPIVOT tables ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present
)
SELECT table_name, column_name,
       replace(lower(data_type), 'varchar', 'string') AS data_type,
       ordinal_position <= if(table_name = 'f_trading', 4, 1) AS required,
       row_count, row_count - present AS null_count
FROM filled JOIN information_schema.columns USING (table_name, column_name)
