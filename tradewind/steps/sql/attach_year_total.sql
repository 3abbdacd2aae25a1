-- Each partner's exports beside the year's.
SELECT * FROM ${exports_by_partner_code} JOIN ${year_totals} USING (co_ano)
