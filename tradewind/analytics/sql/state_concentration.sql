-- Each state's concentration among partners and among products.
WITH members AS (
    SELECT co_ano, sg_uf_ncm, flow, if(co_ncm IS NULL, 'partner', 'product') AS axis,
           sum(amount) AS traded,
           traded / sum(traded) OVER (PARTITION BY co_ano, sg_uf_ncm, flow, axis) AS share
    FROM ${fact_by_flow}
    GROUP BY co_ano, sg_uf_ncm, flow, GROUPING SETS (cod_pais, co_ncm)
    HAVING traded > 0
)
SELECT co_ano, sg_uf_ncm, flow, axis,
       count(*) AS members, sum(traded) AS trade_value, sum((100 * share) ** 2) AS hhi
FROM members
GROUP BY ALL
