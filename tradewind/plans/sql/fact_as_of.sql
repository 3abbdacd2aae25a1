-- The fact as published by the middle of 2025.
SELECT *
FROM ${fact_per_release} fact
WHERE release_date = (
    SELECT max(r.release_date)
    FROM flow_releases r
    WHERE r.file_year = fact.co_ano AND r.release_date <= DATE '2025-06-30'
)
