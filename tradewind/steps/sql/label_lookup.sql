-- The short chapter labels and their use.
SELECT sh2_labels.*, count(co_ano) AS fact_rows
FROM sh2_labels LEFT JOIN ${join_hierarchy} USING (co_sh2)
GROUP BY ALL
