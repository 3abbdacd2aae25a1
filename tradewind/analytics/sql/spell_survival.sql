-- Survival curves of export spells per partner.
WITH lived AS (
    SELECT cod_pais, spell_years AS length, ongoing,
           unnest(generate_series(1, spell_years)) AS reached
    FROM ${export_spells}
)
SELECT cod_pais, reached AS spell_years, count(*) AS at_risk,
       count(*) FILTER (reached = length AND NOT ongoing) AS ended,
       product(1 - ended / at_risk) OVER (PARTITION BY cod_pais ORDER BY reached) AS survival
FROM lived
GROUP BY cod_pais, reached
