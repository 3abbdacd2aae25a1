-- The overlap of each two states' export shares by market.
WITH shares AS (
    SELECT *, exports / sum(exports) OVER (PARTITION BY co_ano, sg_uf_ncm) AS share
    FROM ${active_lanes} SEMI JOIN d_state ON sg_uf = sg_uf_ncm
)
SELECT co_ano, a.sg_uf_ncm AS state_a, b.sg_uf_ncm AS state_b,
       count(*) AS shared_markets, sum(least(a.share, b.share)) AS similarity
FROM shares a JOIN shares b USING (co_ano, co_ncm, cod_pais)
WHERE a.sg_uf_ncm < b.sg_uf_ncm
GROUP BY ALL
