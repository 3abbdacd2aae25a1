-- The readable lines of the yearly files.
SELECT flow, file_year, co_ano, co_ncm, sg_uf_ncm, co_pais, vl_fob
FROM ${parsed_flow_lines}
WHERE reason IS NULL OR reason IN ('wrong_year', 'null_key')
