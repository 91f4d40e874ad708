-- Change records of active plant codes edited between the latest load day
-- and the day after, both at 00:00 (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header),
u AS (SELECT DISTINCT User_Id, Instance, User_Code, First_Name || ' ' || Last_Name AS nm FROM app_user)
SELECT DISTINCT l.Lov_Code AS code, l.Lov_name AS description, l.Active AS active,
       uc.User_Code AS creator_code, uc.nm AS creator_name, l.Created_Date AS created_date,
       l.Modified_By AS modified_by, um.User_Code AS editor_code, um.nm AS editor_name,
       l.Modified_Date AS modified_date,
       CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
       CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
       'M29_PlantMaster' AS module, l.Instance AS instance
FROM list_value l
LEFT JOIN u uc ON l.Created_By = uc.User_Id AND l.Instance = uc.Instance
LEFT JOIN u um ON l.Modified_By = um.User_Id AND l.Instance = um.Instance
WHERE l.Lov_Type = 'PLANT' AND l.Active
  AND l.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
  AND l.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
