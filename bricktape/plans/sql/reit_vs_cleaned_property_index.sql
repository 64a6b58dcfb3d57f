SELECT month, reit_index, property_index AS property_index_all, clean_index AS property_index_clean
FROM reit_index JOIN property_index USING (month) JOIN clean_index USING (month)
