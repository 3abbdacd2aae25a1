-- Each flow's sum per key.
SELECT * EXCLUDE (vl_fob), coalesce(sum(vl_fob), 0) AS vl_fob FROM ${decimal_cast} GROUP BY ALL
