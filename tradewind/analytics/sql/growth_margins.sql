-- Each state's yearly export change by margin.
WITH this_year AS MATERIALIZED ${active_lanes},
last_year AS (
    SELECT * REPLACE (co_ano + 1 AS co_ano) FROM this_year
), lanes AS (
    SELECT co_ano, sg_uf_ncm, coalesce(t.exports, 0) - coalesce(l.exports, 0) AS change,
           CASE WHEN l.exports IS NULL
                    THEN if(count(l.exports) OVER product > 0, 'new_partner', 'new_product')
                WHEN t.exports IS NULL
                    THEN if(count(t.exports) OVER product > 0, 'lost_partner', 'lost_product')
                ELSE 'continuing' END AS margin
    FROM this_year t FULL JOIN last_year l USING (co_ano, co_ncm, sg_uf_ncm, cod_pais)
    WINDOW product AS (PARTITION BY co_ano, sg_uf_ncm, co_ncm)
)
SELECT co_ano, sg_uf_ncm, margin, count(*) AS lanes, sum(change) AS export_change
FROM lanes
WHERE co_ano IN (SELECT co_ano FROM f_trading INTERSECT SELECT co_ano + 1 FROM f_trading)
GROUP BY ALL
