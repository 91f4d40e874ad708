-- Distinct active plants with the creation stamp as 12-hour text (DuckDB).
SELECT DISTINCT Lov_Code AS plant_code, Lov_name AS plant_name, Instance AS instance,
       Active AS active, strftime(Created_Date, '%m/%d/%y %I:%M:%S %p') AS modified_text
FROM list_value
WHERE Lov_Type = 'PLANT' AND Active
