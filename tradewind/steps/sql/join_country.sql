-- Fact rows with their partner.
SELECT * EXCLUDE (co_pais) FROM f_trading LEFT JOIN d_country ON co_pais = cod_pais
