-- The stored fact.
SELECT * FROM f_trading
