-- The keyed source rows under the fact's names.
SELECT flow, co_ano, co_ncm, sg_uf_ncm, co_pais AS cod_pais, vl_fob FROM ${drop_null_keys}
