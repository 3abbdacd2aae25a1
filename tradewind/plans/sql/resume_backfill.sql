-- Each year's content after a backfill of 2020 to 2025 that was stopped during 2023.
SELECT co_ano, if(co_ano <= 2022, 1, 2) AS finished_in_run, count(co_ncm) AS fact_rows,
       coalesce(sum(vl_fob_expo), 0) AS exports, coalesce(sum(vl_fob_impo), 0) AS imports
FROM range(2020, 2026) years (co_ano)
LEFT JOIN (SELECT * FROM ${fact_per_file} WHERE file_year = co_ano) USING (co_ano)
GROUP BY co_ano
