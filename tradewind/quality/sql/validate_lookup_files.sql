-- The status of every expected file in every edition of the code lists.
WITH cells AS MATERIALIZED (
    SELECT *, starts_with(column_name, 'co_') AND NOT regexp_full_match(cell, '[0-9]+') AS bad
    FROM ${lookup_cells} JOIN ${lookup_columns} USING (file_name, column_name)
), repeats AS (
    SELECT edition, file_name
    FROM cells
    WHERE record_no > 0 AND column_name = key_name AND cell IS NOT NULL AND NOT bad
    GROUP BY edition, file_name, if(starts_with(key_name, 'co_'), ltrim(cell, '0'), cell)
    HAVING count(*) > 1
), counts AS (
    SELECT edition, file_name, max(record_no) AS records,
           count(*) FILTER (column_name = key_name AND cell IS NULL) AS null_keys,
           count(DISTINCT record_no) FILTER (bad AND record_no > 0) AS bad_codes,
           (
               SELECT count(*) FROM repeats r
               WHERE r.edition = cells.edition AND r.file_name = cells.file_name
           ) AS repeated_keys
    FROM cells
    GROUP BY edition, file_name
    HAVING count(DISTINCT column_name) = max(width)
), expected AS (
    SELECT DISTINCT parse_dirpath(file_path) AS edition,
           unnest(['PAIS.csv', 'UF.csv', 'NCM.csv', 'NCM_SH.csv']) AS file_name
    FROM lookup_files
)
SELECT edition, file_name,
       CASE
           WHEN edition || '/' || file_name NOT IN (SELECT file_path FROM lookup_files)
               THEN 'missing_file'
           WHEN records IS NULL THEN 'missing_column'
           WHEN null_keys + bad_codes + repeated_keys > 0 THEN 'invalid'
           ELSE 'ok'
       END AS status,
       records, null_keys, bad_codes, repeated_keys
FROM expected LEFT JOIN counts USING (edition, file_name)
