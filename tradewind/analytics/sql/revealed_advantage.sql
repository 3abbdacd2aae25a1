-- Each heading's share of a state's exports over its share of the country's.
SELECT co_ano, sg_uf_ncm, co_sh4, sum(vl_fob_expo) AS exports,
       (exports / sum(exports) OVER (PARTITION BY co_ano, sg_uf_ncm))
       / (sum(exports) OVER (PARTITION BY co_ano, co_sh4) / sum(exports) OVER (PARTITION BY co_ano))
           AS advantage
FROM f_trading JOIN ${classified_products} USING (co_ncm)
WHERE co_sh4 IS NOT NULL
GROUP BY co_ano, sg_uf_ncm, co_sh4
HAVING exports > 0
