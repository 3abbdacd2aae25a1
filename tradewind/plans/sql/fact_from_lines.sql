-- The sound lines of the yearly files summed to fact rows.
SELECT co_ano, co_ncm, sg_uf_ncm, co_pais AS cod_pais,
       coalesce(sum(vl_fob) FILTER (flow = 'EXP'), 0)::DECIMAL(38, 9) AS vl_fob_expo,
       coalesce(sum(vl_fob) FILTER (flow = 'IMP'), 0)::DECIMAL(38, 9) AS vl_fob_impo
FROM ${parsed_flow_lines}
WHERE reason IS NULL
GROUP BY ALL
