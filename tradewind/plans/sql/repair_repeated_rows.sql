-- Each year before and after copies are dropped and repeated keys merged.
SELECT co_ano, sum(copies)::BIGINT AS rows_before, sum(copies - 1)::BIGINT AS copies_removed,
       count(DISTINCT (co_ncm, sg_uf_ncm, cod_pais)) AS rows_after,
       coalesce(sum(vl_fob_expo), 0) AS exports, coalesce(sum(vl_fob_impo), 0) AS imports
FROM (SELECT *, count(*) AS copies FROM f_trading GROUP BY ALL)
GROUP BY ALL
