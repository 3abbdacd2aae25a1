-- Each year's exports.
SELECT co_ano, sum(vl_fob_expo) AS total_expo FROM f_trading GROUP BY ALL
