-- Every data line of the yearly files, typed, with its first fault.
WITH split AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS raw
    FROM flow_lines JOIN ${flow_file_headers} USING (file_path)
    WHERE line_no > 1 AND line_text <> ''
), texts AS (
    SELECT *,
           list_transform(
               raw,
               lambda f: nullif(nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), ''), 'NA')
           ) AS cells,
           cells[list_position(names, 'CO_ANO')] AS year_text,
           cells[list_position(names, 'CO_NCM')] AS product_text,
           cells[list_position(names, 'CO_PAIS')] AS partner_text,
           cells[list_position(names, 'VL_FOB')] AS value_text
    FROM split
), typed AS (
    SELECT *,
           try_cast(regexp_extract(year_text, '^[0-9]+$') AS BIGINT) AS co_ano,
           try_cast(regexp_extract(product_text, '^[0-9]+$') AS BIGINT) AS co_ncm,
           cells[list_position(names, 'SG_UF_NCM')] AS sg_uf_ncm,
           try_cast(regexp_extract(partner_text, '^[0-9]+$') AS BIGINT) AS co_pais,
           try_cast(regexp_extract(value_text, '^-?[0-9]+(\.[0-9]{1,2}0*)?$') AS DECIMAL(18, 2))
               AS vl_fob
    FROM texts
)
SELECT file_path, line_no, line_text, flow, file_year, co_ano, co_ncm, sg_uf_ncm, co_pais, vl_fob,
       CASE
           WHEN NOT complete THEN 'missing_column'
           WHEN len(raw) <> len(names) OR array_to_string(raw, ';') <> line_text THEN 'field_count'
           WHEN list_count([year_text, product_text, partner_text, value_text])
                > list_count([co_ano, co_ncm, co_pais, vl_fob]) THEN 'bad_number'
           WHEN co_ano <> file_year THEN 'wrong_year'
           WHEN list_count([co_ano, co_ncm, co_pais]) < 3 OR sg_uf_ncm IS NULL THEN 'null_key'
       END AS reason
FROM typed
