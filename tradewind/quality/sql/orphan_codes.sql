-- The codes at which each link from the fact to a dimension breaks.
WITH links AS (
    SELECT co_ano, exported, imported,
           unnest(['state', 'country', 'product', 'hierarchy', 'label']) AS link,
           unnest([
               if(s.sg_uf IS NULL, sg_uf_ncm, NULL),
               if(c.co_pais IS NULL, cod_pais::VARCHAR, NULL),
               if(n.co_ncm IS NULL, f.co_ncm::VARCHAR, NULL),
               if(h.co_sh6 IS NULL, n.co_ncm::VARCHAR, NULL),
               if(l.co_sh2 IS NULL, h.co_sh2::VARCHAR, NULL)
           ]) AS code
    FROM ${filled_fact} f
    LEFT JOIN d_state s ON s.sg_uf = sg_uf_ncm
    LEFT JOIN d_country c ON c.co_pais = cod_pais
    LEFT JOIN d_ncm n USING (co_ncm)
    LEFT JOIN d_sh h USING (co_sh6)
    LEFT JOIN sh2_labels l USING (co_sh2)
)
SELECT link, code, count(*) AS fact_rows, min(co_ano) AS first_year, max(co_ano) AS last_year,
       sum(exported) AS exports, sum(imported) AS imports
FROM links
WHERE code IS NOT NULL
GROUP BY ALL
