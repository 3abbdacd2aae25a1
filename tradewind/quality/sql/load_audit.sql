-- Where the rows and dollars of each yearly file go.
WITH classed AS (
    SELECT *, source AS whole_row,
           CASE WHEN list_count([co_ano, co_ncm, co_pais]) < 3 OR sg_uf_ncm IS NULL THEN 'null_key'
                WHEN co_ano <> file_year THEN 'other_year'
                ELSE 'kept' END AS fate
    FROM ${flows} source
)
SELECT flow, file_year, count(*) AS rows_read,
       count(*) FILTER (fate = 'null_key') AS null_key_rows,
       count(*) FILTER (fate = 'other_year') AS other_year_rows,
       count(*) FILTER (fate = 'kept') AS kept_rows,
       coalesce(sum(vl_fob) FILTER (fate = 'kept'), 0)::DECIMAL(38, 9) AS kept_value,
       coalesce(sum(vl_fob) FILTER (fate <> 'kept'), 0)::DECIMAL(38, 9) AS lost_value,
       count(*) FILTER (fate = 'kept' AND vl_fob IS NULL) AS null_value_rows,
       kept_rows - count(DISTINCT whole_row) FILTER (fate = 'kept') AS repeat_rows,
       count(DISTINCT (co_ano, co_ncm, sg_uf_ncm, co_pais)) FILTER (fate = 'kept') AS fact_keys
FROM classed
GROUP BY flow, file_year
