-- The columns that each code list must have; the first is its key.
SELECT file_name, table_name,
       names[1] AS key_name, len(names) AS width, unnest(names) AS column_name
FROM (
    VALUES ('PAIS.csv', 'd_country', ['co_pais', 'no_pais', 'no_pais_ing']),
           ('UF.csv', 'd_state', ['sg_uf', 'no_uf', 'no_regiao']),
           ('NCM.csv', 'd_ncm', ['co_ncm', 'co_sh6', 'no_ncm_por', 'no_ncm_ing']),
           ('NCM_SH.csv', 'd_sh', [
               'co_sh6', 'no_sh6_por', 'no_sh6_ing',
               'co_sh4', 'no_sh4_por', 'no_sh4_ing',
               'co_sh2', 'no_sh2_por', 'no_sh2_ing'
           ])
) lists (file_name, table_name, names)
