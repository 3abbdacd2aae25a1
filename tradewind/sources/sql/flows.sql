-- Export and import rows together.
SELECT 'EXP' AS flow, * FROM export_flows
UNION ALL BY NAME
SELECT 'IMP' AS flow, * FROM import_flows
