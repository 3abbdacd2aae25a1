-- The fact with null money as 0.
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais,
       coalesce(vl_fob_expo, 0) AS exported, coalesce(vl_fob_impo, 0) AS imported
FROM f_trading
