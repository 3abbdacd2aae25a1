-- Each state's trade by map code.
SELECT 'BR-' || sg_uf AS geo_uf, no_uf, no_regiao,
       sum(exported) AS exports, sum(imported) AS imports, sum(exported - imported) AS balance
FROM ${filled_fact} LEFT JOIN d_state ON sg_uf = sg_uf_ncm
GROUP BY ALL
