-- Change records of active users of active depots edited in the run window (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header)
SELECT DISTINCT c.Sales_Center_Code AS code, u.User_Code AS description, u.Active AS active,
       CAST(NULL AS VARCHAR) AS creator_code, CAST(NULL AS VARCHAR) AS creator_name, u.Created_Date AS created_date,
       CAST(NULL AS BIGINT) AS modified_by, CAST(NULL AS VARCHAR) AS editor_code, CAST(NULL AS VARCHAR) AS editor_name,
       u.Modified_Date AS modified_date,
       CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
       CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
       'M08_SellerMaster' AS module, u.Instance AS instance
FROM app_user u
JOIN sales_center c ON u.Sales_Center_Id = c.Sales_Center_Id AND u.Instance = c.Instance AND c.Active
WHERE u.Active
  AND u.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
  AND u.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
