-- The keyed source rows in the fact's money type.
SELECT * REPLACE (vl_fob::DECIMAL(38, 9) AS vl_fob) FROM ${fact_rename}
