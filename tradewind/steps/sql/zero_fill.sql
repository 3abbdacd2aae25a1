-- The joined sums with 0 for an absent flow.
SELECT * REPLACE (coalesce(vl_fob_expo, 0) AS vl_fob_expo, coalesce(vl_fob_impo, 0) AS vl_fob_impo),
       merged.vl_fob_expo IS NULL OR merged.vl_fob_impo IS NULL AS one_way
FROM ${merge_flows} merged
