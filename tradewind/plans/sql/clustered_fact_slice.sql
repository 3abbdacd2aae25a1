-- One year of one state.
SELECT * FROM f_trading WHERE co_ano = 2024 AND sg_uf_ncm = 'KA'
