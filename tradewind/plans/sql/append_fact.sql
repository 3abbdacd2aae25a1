-- Each year's content after appending the export file of 2025 without its keyless rows.
SELECT co_ano, count(*) AS fact_rows,
       coalesce(sum(vl_fob_expo), 0) AS exports, coalesce(sum(vl_fob_impo), 0) AS imports,
       count(*) - count(vl_fob_expo) AS null_exports, count(*) - count(vl_fob_impo) AS null_imports
FROM (
    SELECT co_ano, vl_fob_expo, vl_fob_impo FROM f_trading
    UNION ALL
    SELECT co_ano, vl_fob, 0
    FROM export_flows
    WHERE file_year = 2025 AND COLUMNS(['co_ano', 'co_ncm', 'sg_uf_ncm', 'co_pais']) IS NOT NULL
)
GROUP BY ALL
