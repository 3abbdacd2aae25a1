-- The codes and fact rows behind each country name.
SELECT no_pais, count(*) AS codes, sum(fact_rows)::BIGINT AS fact_rows
FROM ${dim_country}
GROUP BY ALL
