-- Each partner's points in the concentration index.
SELECT co_ano, cod_pais, (100 * share) ** 2 AS points FROM ${safe_share}
