-- Fact rows with their year as a date.
SELECT *, if(co_ano BETWEEN 1 AND 9999, make_date(co_ano, 1, 1), NULL) AS dt_ano FROM f_trading
