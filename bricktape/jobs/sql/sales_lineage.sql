SELECT * FROM lineage
