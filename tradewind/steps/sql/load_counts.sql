-- What a load of all source rows writes and leaves out.
SELECT count(DISTINCT file_year) AS years,
       (SELECT count(*) FROM ${fact_per_file} WHERE file_year = co_ano) AS fact_rows_loaded,
       count(*) FILTER (keyed AND co_ano <> file_year) AS rows_set_aside,
       count(*) FILTER (NOT keyed) AS rows_dropped
FROM (
    SELECT *, list_count([co_ano, co_ncm, co_pais]) = 3 AND sg_uf_ncm IS NOT NULL AS keyed
    FROM ${flows}
)
