-- Active product key codes, one row per code row (DuckDB).
SELECT Lov_Id AS internal_id, Lov_Type AS type, Lov_Code AS code, Lov_name AS name,
       Instance AS instance, Active AS active, Created_Date AS created_date, Modified_Date AS modified_date
FROM list_value
WHERE Lov_Type = 'CLAVE_PROD_TYPE' AND Active
