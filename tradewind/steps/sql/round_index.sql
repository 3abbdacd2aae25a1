-- The concentration index before and after rounding.
SELECT *, round(points) AS hhi FROM ${sum_squared_shares}
