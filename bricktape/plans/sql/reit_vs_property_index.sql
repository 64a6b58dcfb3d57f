SELECT *, property_index - reit_index AS gap FROM reit_index JOIN property_index USING (month)
