-- The yearly scorecard of a fresh deployment.
WITH fact AS (
    SELECT * FROM ${fact_per_file} WHERE file_year = co_ano
), names AS (
    SELECT entry['co_pais']::BIGINT AS cod_pais, entry['no_pais'] AS no_pais
    FROM ${new_dimension_entries} WHERE table_name = 'd_country'
), years AS (
    SELECT co_ano, count(*) AS fact_rows, sum(vl_fob_expo) AS exports, sum(vl_fob_impo) AS imports
    FROM fact GROUP BY ALL
), squares AS (
    SELECT co_ano, sum(sold::DOUBLE ** 2) AS squares
    FROM (SELECT co_ano, cod_pais, sum(vl_fob_expo) AS sold FROM fact GROUP BY ALL)
    GROUP BY ALL
), partners AS (
    SELECT co_ano, no_pais, sum(vl_fob_expo) AS sold
    FROM fact LEFT JOIN names USING (cod_pais)
    GROUP BY co_ano, no_pais
    QUALIFY row_number() OVER (PARTITION BY co_ano ORDER BY sold DESC, no_pais) = 1
), chapters AS (
    SELECT co_ano, coalesce(no_sh2_curto_por, no_sh2_por) AS top_chapter
    FROM fact LEFT JOIN ${new_product_chapters} USING (co_ncm) LEFT JOIN sh2_labels USING (co_sh2)
    GROUP BY co_ano, top_chapter
    QUALIFY row_number() OVER (PARTITION BY co_ano ORDER BY sum(vl_fob_expo) DESC, top_chapter) = 1
)
SELECT co_ano, fact_rows, exports, imports, exports - imports AS balance,
       round(10000 * squares / nullif(exports, 0)::DOUBLE ** 2) AS hhi,
       no_pais AS top_partner, sold / nullif(exports, 0) AS top_share, top_chapter
FROM years JOIN squares USING (co_ano) JOIN partners USING (co_ano) JOIN chapters USING (co_ano)
