-- Every non-key cell of the freshly loaded dimensions.
SELECT table_name, code, column_name, cell_value
FROM (
    SELECT table_name, key_name, entry[key_name] AS code,
           unnest(map_keys(entry)) AS column_name, unnest(map_values(entry)) AS cell_value
    FROM ${new_dimension_entries}
)
WHERE column_name <> key_name
