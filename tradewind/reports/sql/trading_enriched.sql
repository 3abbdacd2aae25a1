-- Every fact row with its names.
SELECT co_ano, if(co_ano BETWEEN 1 AND 9999, make_date(co_ano, 1, 1), NULL) AS dt_ano,
       sg_uf, 'BR-' || sg_uf AS geo_uf, no_uf, no_regiao, no_pais, no_pais_ing, co_sh2,
       chapter_por AS no_sh2_por, chapter_ing AS no_sh2_ing, p.no_sh2_por AS no_sh2_por_oficial,
       short_por AS no_sh6_por, short_ing AS no_sh6_ing, p.no_sh6_por AS no_sh6_por_oficial,
       vl_fob_expo, vl_fob_impo, vl_fob_expo - vl_fob_impo AS vl_saldo
FROM f_trading
LEFT JOIN d_state ON sg_uf = sg_uf_ncm
LEFT JOIN d_country ON co_pais = cod_pais
LEFT JOIN ${classified_products} p USING (co_ncm)
