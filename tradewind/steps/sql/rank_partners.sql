-- Each year's partner names by falling exports.
SELECT *, (row_number() OVER (PARTITION BY co_ano ORDER BY expo DESC, no_pais))::INT AS place
FROM ${exports_by_partner_name}
