-- Each heading's most similar heading by export routes, and the families that these links form.
WITH RECURSIVE routes AS (
    SELECT co_sh4, sg_uf_ncm, cod_pais, count(*) OVER (PARTITION BY co_sh4) AS size
    FROM f_trading JOIN ${classified_products} USING (co_ncm)
    WHERE vl_fob_expo > 0 AND co_sh4 IS NOT NULL
    GROUP BY co_sh4, sg_uf_ncm, cod_pais
), links AS MATERIALIZED (
    SELECT a.co_sh4, b.co_sh4 AS nearest_sh4, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM routes a JOIN routes b USING (sg_uf_ncm, cod_pais)
    WHERE a.co_sh4 <> b.co_sh4
    GROUP BY a.co_sh4, b.co_sh4, a.size, b.size
    QUALIFY row_number() OVER (PARTITION BY a.co_sh4 ORDER BY similarity DESC, b.co_sh4) = 1
), reach AS (
    SELECT co_sh4, co_sh4 AS reached FROM routes
    UNION
    SELECT reach.co_sh4, b
    FROM reach
    JOIN (SELECT co_sh4 a, nearest_sh4 b FROM links UNION SELECT nearest_sh4, co_sh4 FROM links)
        ON a = reached
)
SELECT co_sh4, nearest_sh4, similarity, min(reached) AS family, count(*) AS family_size
FROM reach LEFT JOIN links USING (co_sh4)
GROUP BY ALL
