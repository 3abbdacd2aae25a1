-- The five columns of each sound line.
SELECT file_path, line_no, co_ano, co_ncm, sg_uf_ncm, co_pais, vl_fob
FROM ${parsed_flow_lines}
WHERE reason IS NULL
