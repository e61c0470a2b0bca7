-- Areas keyed in the order of their codes, and the unknown member.
SELECT row_number() OVER (ORDER BY area_code) AS area_key, false AS is_unknown, * FROM area
UNION ALL SELECT -1, true, 'N/I', 'Nao Informado', 'Nao Informado', NULL
