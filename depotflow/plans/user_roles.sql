-- Users with a role, active or not, modification date as deactivation date (DuckDB).
SELECT DISTINCT First_Name AS user_name, User_Code AS user_code, CAST(Role_Id AS VARCHAR) AS role,
       Created_Date AS created_date, Modified_Date AS deactivated_date, Instance AS instance, Active AS active
FROM app_user WHERE Role_Id IS NOT NULL
