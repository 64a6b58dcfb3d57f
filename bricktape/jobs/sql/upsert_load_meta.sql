SELECT *, if(meta_key IN (SELECT meta_key FROM load_meta), 'replaced', 'inserted') AS outcome
FROM lineage
UNION ALL
SELECT *, 'kept' FROM load_meta ANTI JOIN lineage USING (meta_key)
