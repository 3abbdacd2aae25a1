-- Each month's total from release to release.
WITH totals AS (
    SELECT file_year, flow, co_mes, release_date,
           coalesce(sum(vl_fob), 0)::DECIMAL(38, 9) AS trade_value
    FROM (SELECT DISTINCT ON (row_id) * FROM flow_releases)
    WHERE co_mes BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT file_year, flow, co_mes, release_date, (row_number() OVER by_date)::INT AS release_no,
       trade_value, trade_value - lag(trade_value) OVER by_date AS revision,
       trade_value / nullif(first(trade_value) OVER by_date, 0) AS ratio_to_first
FROM totals
WINDOW by_date AS (PARTITION BY file_year, flow, co_mes ORDER BY release_date)
