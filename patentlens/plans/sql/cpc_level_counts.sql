-- Distinct patents per code at each level of the CPC scheme, and their share of all patents.
WITH codes AS (
  SELECT 1 AS place, 'section' AS level, cpc_section AS code, patent_id FROM cpc
  UNION ALL SELECT 2, 'class', cpc_class, patent_id FROM cpc
  UNION ALL SELECT 3, 'subclass', cpc_subclass, patent_id FROM cpc
  UNION ALL SELECT 4, 'group', cpc_group, patent_id FROM cpc
)
SELECT level, code, count(DISTINCT patent_id) AS patents, count(DISTINCT patent_id) / (SELECT count(DISTINCT patent_id) FROM cpc) AS share
FROM codes WHERE code IS NOT NULL GROUP BY place, level, code ORDER BY place, patents DESC, code
