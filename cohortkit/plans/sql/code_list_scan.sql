-- The distinct code texts of the lovastatin list. (DuckDB)
SELECT DISTINCT code FROM ndc_lists WHERE list_name = 'lovastatin'
