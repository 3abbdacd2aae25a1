-- The feed's volume and redeliveries per release and day of sending.
SELECT file_year, release_date, sent_at::DATE AS sent_day,
       (sent_at::DATE - release_date)::INT AS days_late,
       count(*) AS sent_rows, sum(deliveries - 1)::BIGINT AS redeliveries,
       coalesce(sum(vl_fob), 0)::DECIMAL(38, 9) AS trade_value
FROM (SELECT *, count(*) AS deliveries FROM flow_releases GROUP BY ALL)
GROUP BY ALL
