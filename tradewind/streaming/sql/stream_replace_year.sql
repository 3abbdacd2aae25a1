-- The fact of each year's newest release.
SELECT *
FROM ${fact_per_release} fact
WHERE release_date = (SELECT max(r.release_date) FROM flow_releases r WHERE file_year = fact.co_ano)
