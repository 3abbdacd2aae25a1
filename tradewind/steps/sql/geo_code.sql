-- Fact rows with their state's map code.
SELECT f_trading.*, 'BR-' || sg_uf AS geo_uf FROM f_trading LEFT JOIN d_state ON sg_uf = sg_uf_ncm
