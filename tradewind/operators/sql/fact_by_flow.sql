-- Each fact row once per flow.
SELECT co_ano, co_ncm, sg_uf_ncm, cod_pais,
       unnest(['EXP', 'IMP']) AS flow, unnest([exported, imported]) AS amount
FROM ${filled_fact}
