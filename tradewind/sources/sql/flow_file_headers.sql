-- One row per yearly file, with the names in its header.
SELECT file_path,
       left(parse_filename(file_path), 3) AS flow,
       substr(parse_filename(file_path), 5, 4)::BIGINT AS file_year,
       coalesce(
           list_transform(
               string_split(ltrim(max(line_text) FILTER (line_no = 1), chr(65279)), ';'),
               lambda name: trim(name, '"')
           ),
           []
       ) AS names,
       list_has_all(names, ['CO_ANO', 'CO_NCM', 'SG_UF_NCM', 'CO_PAIS', 'VL_FOB']) AS complete,
       count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
FROM flow_lines
WHERE regexp_full_match(parse_filename(file_path), '(EXP|IMP)_[0-9]{4}\.csv')
GROUP BY file_path
