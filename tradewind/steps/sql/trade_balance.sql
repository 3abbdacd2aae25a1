-- Fact rows with their balance.
SELECT *, vl_fob_expo - vl_fob_impo AS vl_saldo FROM f_trading
