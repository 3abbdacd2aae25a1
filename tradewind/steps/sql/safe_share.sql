-- Each partner's share of the year's exports.
SELECT *, expo / nullif(total_expo, 0) AS share FROM ${attach_year_total}
