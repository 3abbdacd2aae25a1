-- The full outer join of the two flows' sums.
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais, e.vl_fob AS vl_fob_expo, i.vl_fob AS vl_fob_impo
FROM (SELECT * FROM ${aggregate_flow} WHERE flow = 'EXP') e
FULL JOIN (SELECT * FROM ${aggregate_flow} WHERE flow = 'IMP') i
    USING (co_ano, co_ncm, sg_uf_ncm, cod_pais)
