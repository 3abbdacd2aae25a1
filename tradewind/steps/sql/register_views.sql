-- The yearly scorecard of the stored star schema.
WITH chapters AS (
    SELECT co_ano, no_sh2_por, count(*) AS n, coalesce(sum(vl_fob_expo), 0) AS sold,
           coalesce(sum(vl_fob_impo), 0) AS bought, coalesce(sum(vl_saldo), 0) AS net
    FROM ${trading_enriched}
    GROUP BY ALL
)
SELECT co_ano, sum(n)::BIGINT AS fact_rows,
       sum(sold) AS exports, sum(bought) AS imports, sum(net) AS balance,
       hhi, no_pais AS top_partner, share AS top_share,
       first(no_sh2_por ORDER BY sold DESC, no_sh2_por) AS top_chapter
FROM chapters
JOIN ${country_concentration} USING (co_ano)
JOIN ${top_partner_by_year} USING (co_ano)
GROUP BY ALL
