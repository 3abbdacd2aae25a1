-- Every field of every code list, under its lower-cased header. Record 0 is the header.
WITH texts AS (
    SELECT file_path,
           array_to_string(
               list_transform(
                   regexp_extract_all(hex(content), '..'), lambda byte: chr(('0x' || byte)::INT)
               ),
               ''
           ) AS text
    FROM lookup_files
), tokenised AS (
    SELECT file_path,
           regexp_extract_all(
               rtrim(text, e'\r\n') || e'\n', '(?:"(?:[^"]|"")*"|[^;\r\n]*)(?:;|[\r\n]+)'
           ) AS tokens
    FROM texts
), tokens AS (
    SELECT file_path, unnest(tokens) AS token, unnest(range(len(tokens))) AS token_no FROM tokenised
), fields AS (
    SELECT file_path, token_no,
           regexp_replace(token, '(;|[\r\n]+)$', '') AS field,
           if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS text,
           count(*) FILTER (token NOT LIKE '%;') OVER (
               PARTITION BY file_path ORDER BY token_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS record_no
    FROM tokens
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, record_no ORDER BY token_no) AS field_no
    FROM fields
)
SELECT parse_dirpath(file_path) AS edition,
       parse_filename(file_path) AS file_name,
       record_no,
       lower(first(text) OVER (PARTITION BY file_path, field_no ORDER BY record_no)) AS column_name,
       nullif(nullif(text, ''), 'NA') AS cell
FROM placed
