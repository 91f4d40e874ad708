-- Change records of lead-time-scope routes edited in the run window (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header),
u AS (SELECT DISTINCT User_Id, Instance, User_Code, First_Name || ' ' || Last_Name AS nm FROM app_user)
SELECT DISTINCT c.Sales_Center_Code AS code, CAST(r.Group_Id AS VARCHAR) AS description, r.Active AS active,
       uc.User_Code AS creator_code, uc.nm AS creator_name, r.Created_Date AS created_date,
       r.Modified_By AS modified_by, um.User_Code AS editor_code, um.nm AS editor_name,
       r.Modified_Date AS modified_date,
       CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
       CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
       'M28_RouteTypeLeadTime' AS module, r.Instance AS instance
FROM route r
JOIN sales_center c ON r.Sales_Center_Id = c.Sales_Center_Id AND r.Instance = c.Instance
                   AND c.Active AND c.Sales_Center_Code IS NOT NULL AND r.Group_Id IS NOT NULL
LEFT JOIN u uc ON r.Created_By = uc.User_Id AND r.Instance = uc.Instance
LEFT JOIN u um ON r.Modified_By = um.User_Id AND r.Instance = um.Instance
WHERE r.Active
  AND r.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
  AND r.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
