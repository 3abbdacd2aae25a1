-- The entries of the newest code lists, each as a map from column name to text.
SELECT table_name, key_name,
       map(list(column_name), list(
           CASE WHEN starts_with(column_name, 'co_') THEN try_cast(cell AS BIGINT)::VARCHAR
                WHEN column_name = 'no_pais' AND cell = 'Países Baixos (Holanda)' THEN 'Holanda'
                ELSE cell END
       )) AS entry
FROM ${lookup_cells} JOIN ${lookup_columns} USING (file_name, column_name)
WHERE edition = '2026-12' AND record_no > 0
GROUP BY table_name, key_name, record_no
