-- Fact rows with their state.
SELECT * FROM f_trading LEFT JOIN d_state ON sg_uf = sg_uf_ncm
