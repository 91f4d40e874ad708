-- Rows checked and violations per warn-only rule of three masters (DuckDB).
WITH plants AS (
    SELECT DISTINCT Lov_Code AS plant_code, Lov_name, Instance, Active,
           strftime(Created_Date, '%m/%d/%y %I:%M:%S %p') AS t
    FROM list_value WHERE Lov_Type = 'PLANT' AND Active
), keys AS (
    SELECT Lov_Id AS internal_id FROM list_value WHERE Lov_Type = 'CLAVE_PROD_TYPE' AND Active
), sup AS (
    SELECT u.User_Code AS user_code, u.First_Name || ' ' || u.Last_Name AS supervisor
    FROM app_user u
    LEFT JOIN sales_center c ON u.Sales_Center_Id = c.Sales_Center_Id AND u.Instance = c.Instance
    WHERE u.User_Position_Level_Id = 7 AND u.Active
)
SELECT 'plants' AS dataset, 'valid_plant_code' AS rule, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE plant_code IS NULL)::BIGINT AS violations FROM plants
UNION ALL
SELECT 'product_key_codes', 'valid_internal_id', count(*)::BIGINT,
       count(*) FILTER (WHERE internal_id IS NULL)::BIGINT FROM keys
UNION ALL
SELECT 'supervisors', 'valid_user_code', count(*)::BIGINT,
       count(*) FILTER (WHERE user_code IS NULL)::BIGINT FROM sup
UNION ALL
SELECT 'supervisors', 'valid_supervisor_name', count(*)::BIGINT,
       count(*) FILTER (WHERE supervisor IS NULL)::BIGINT FROM sup
