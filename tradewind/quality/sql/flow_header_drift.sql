-- Each yearly file's header against the usual one of its flow.
WITH files AS MATERIALIZED ${flow_file_headers},
usual AS (
    SELECT flow, names AS usual
    FROM files
    GROUP BY flow, names
    QUALIFY row_number() OVER (PARTITION BY flow ORDER BY count(*) DESC, min(file_path)) = 1
)
SELECT file_path, flow,
       array_to_string(
           [n FOR n IN ['CO_ANO', 'CO_NCM', 'CO_PAIS', 'SG_UF_NCM', 'VL_FOB'] IF n NOT IN names],
           ','
       ) AS missing_required,
       array_to_string(list_sort([n FOR n IN names IF n NOT IN usual]), ',') AS added_columns,
       [n FOR n IN names IF n IN usual] <> [n FOR n IN usual IF n IN names] AS reordered,
       data_lines
FROM files JOIN usual USING (flow)
