-- The files of 2026.
SELECT file_path, data_lines, flow, file_year FROM ${flow_file_headers} WHERE file_year = 2026
