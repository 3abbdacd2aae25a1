-- The fact rows of one listed state.
SELECT * FROM f_trading SEMI JOIN d_state ON sg_uf = sg_uf_ncm WHERE sg_uf_ncm = 'KA'
