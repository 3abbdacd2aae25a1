-- Files, accepted lines and rejected lines per flow and year.
SELECT flow, file_year, count(DISTINCT file_path) AS files,
       count(line_no) - count(reason) AS accepted_lines, count(reason) AS rejected_lines,
       coalesce(sum(vl_fob) FILTER (reason IS NULL), 0)::DECIMAL(38, 9) AS accepted_value
FROM ${flow_file_headers} LEFT JOIN ${parsed_flow_lines} USING (file_path, flow, file_year)
GROUP BY ALL
