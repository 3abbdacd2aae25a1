-- The unrounded concentration index.
SELECT co_ano, sum(points) AS points FROM ${squared_percent} GROUP BY ALL
