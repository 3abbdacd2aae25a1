-- Each product that reaches a subheading, with its codes and labels.
SELECT co_ncm, d_sh.*,
       coalesce(no_sh2_curto_por, no_sh2_por) AS chapter_por,
       coalesce(no_sh2_curto_ing, no_sh2_ing) AS chapter_ing,
       regexp_replace(split_part(no_sh6_por, ',', 1), edge_space, '', 'g') AS short_por,
       regexp_replace(split_part(no_sh6_ing, ',', 1), edge_space, '', 'g') AS short_ing
FROM d_ncm
JOIN (SELECT *, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$' AS edge_space FROM d_sh) d_sh USING (co_sh6)
LEFT JOIN sh2_labels USING (co_sh2)
