-- For each IPC code, the share of its distinct patents that carry each CPC subclass.
WITH codes AS (
  SELECT DISTINCT patent_id, section || ipc_class || subclass || main_group AS IPC_number
  FROM ipc WHERE section || ipc_class || subclass || main_group IS NOT NULL
), subclasses AS (
  SELECT DISTINCT patent_id, cpc_subclass FROM cpc WHERE cpc_subclass IS NOT NULL
), sizes AS (SELECT IPC_number, count(*) AS patents FROM codes GROUP BY 1)
SELECT c.IPC_number, s.cpc_subclass, z.patents, count(*) AS joint, count(*) / z.patents AS share
FROM codes c JOIN subclasses s USING (patent_id) JOIN sizes z USING (IPC_number)
GROUP BY c.IPC_number, s.cpc_subclass, z.patents
