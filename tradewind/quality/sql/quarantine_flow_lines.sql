-- The faulty lines of the yearly files.
SELECT file_path, line_no, reason, line_text FROM ${parsed_flow_lines} WHERE reason IS NOT NULL
