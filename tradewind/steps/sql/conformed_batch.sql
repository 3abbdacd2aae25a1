-- The keyed import rows in the fact's shape.
SELECT * EXCLUDE (flow, vl_fob), 0::DECIMAL(38, 9) AS vl_fob_expo, vl_fob AS vl_fob_impo
FROM ${decimal_cast}
WHERE flow = 'IMP'
