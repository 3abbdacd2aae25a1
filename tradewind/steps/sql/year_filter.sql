-- One year of the stored fact.
SELECT * FROM f_trading WHERE co_ano = 2026
