-- Each product's chapter by the newest code lists.
WITH entries AS MATERIALIZED ${new_dimension_entries}
SELECT co_ncm, co_sh2, no_sh2_por
FROM (
    SELECT entry['co_ncm']::BIGINT AS co_ncm, entry['co_sh6'] AS co_sh6
    FROM entries WHERE table_name = 'd_ncm'
)
JOIN (
    SELECT entry['co_sh6'] AS co_sh6, entry['co_sh2']::BIGINT AS co_sh2,
           entry['no_sh2_por'] AS no_sh2_por
    FROM entries WHERE table_name = 'd_sh'
) USING (co_sh6)
