-- One window's change batch: every feed, one record per (code, modified
-- time, module, tenant), stamped 07:00 of the run date (DuckDB).
WITH feeds AS (
    SELECT * FROM (
        WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header),
        u AS (SELECT DISTINCT User_Id, Instance, User_Code, First_Name || ' ' || Last_Name AS nm FROM app_user)
        SELECT DISTINCT r.Retailer_Code AS code, r.Retailer_Name AS description, r.Active AS active,
               uc.User_Code AS creator_code, uc.nm AS creator_name, r.Created_Date AS created_date,
               r.Modified_By AS modified_by, um.User_Code AS editor_code, um.nm AS editor_name,
               r.Modified_Date AS modified_date,
               CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
               CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
               'M10_RetailerMaster' AS module, r.Instance AS instance
        FROM retailer r
        LEFT JOIN u uc ON r.Created_By = uc.User_Id AND r.Instance = uc.Instance
        LEFT JOIN u um ON r.Modified_By = um.User_Id AND r.Instance = um.Instance
        WHERE r.Active
          AND r.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
          AND r.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
    )
    UNION ALL
    SELECT * FROM (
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
    )
    UNION ALL
    SELECT * FROM (
        WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header),
        u AS (SELECT DISTINCT User_Id, Instance, User_Code, First_Name || ' ' || Last_Name AS nm FROM app_user)
        SELECT DISTINCT c.Sales_Center_Code AS code, CAST(r.Route_Code AS VARCHAR) AS description, r.Active AS active,
               uc.User_Code AS creator_code, uc.nm AS creator_name, r.Created_Date AS created_date,
               r.Modified_By AS modified_by, um.User_Code AS editor_code, um.nm AS editor_name,
               r.Modified_Date AS modified_date,
               CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
               CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
               'M07_RouteMaster' AS module, r.Instance AS instance
        FROM route r
        JOIN sales_center c ON r.Sales_Center_Id = c.Sales_Center_Id AND r.Instance = c.Instance
                           AND c.Active AND c.Sales_Center_Code IS NOT NULL
        JOIN user_route_mapping m ON r.Route_Id = m.Route_Id AND r.Sales_Center_Id = m.Sales_Center_Id AND r.Instance = m.Instance
        JOIN app_user s ON m.Seller_Id = s.User_Id AND m.Instance = s.Instance AND s.Active
        LEFT JOIN u uc ON r.Created_By = uc.User_Id AND r.Instance = uc.Instance
        LEFT JOIN u um ON r.Modified_By = um.User_Id AND r.Instance = um.Instance
        WHERE r.Active
          AND r.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
          AND r.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
    )
    UNION ALL
    SELECT * FROM (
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
    )
    UNION ALL
    SELECT * FROM (
        WITH run AS (SELECT max(CAST("Date" AS DATE)) AS b FROM van_load_header),
        u AS (SELECT DISTINCT User_Id, Instance, User_Code, First_Name || ' ' || Last_Name AS nm FROM app_user)
        SELECT DISTINCT r.Product_Code AS code, CAST(r.Sequence AS VARCHAR) AS description, r.Active AS active,
               uc.User_Code AS creator_code, uc.nm AS creator_name, r.Created_Date AS created_date,
               r.Modified_By AS modified_by, um.User_Code AS editor_code, um.nm AS editor_name,
               r.Modified_Date AS modified_date,
               CAST(NULL AS BIGINT) AS log_user_activity_id, CAST(NULL AS VARCHAR) AS log_user_activity_ip,
               CAST(NULL AS VARCHAR) AS activity_code, CAST(NULL AS VARCHAR) AS module_name,
               'C20_ProductSequence' AS module, r.Instance AS instance
        FROM product r
        LEFT JOIN u uc ON r.Created_By = uc.User_Id AND r.Instance = uc.Instance
        LEFT JOIN u um ON r.Modified_By = um.User_Id AND r.Instance = um.Instance
        WHERE r.Active AND r.Product_Level_Id = 5
          AND r.Modified_Date >= CAST((SELECT b FROM run) AS TIMESTAMP)
          AND r.Modified_Date <= CAST((SELECT b FROM run) + 1 AS TIMESTAMP)
    )
    UNION ALL
    SELECT * FROM (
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
    )
)
SELECT code, description, active, creator_code, creator_name, created_date, modified_by, editor_code, editor_name, modified_date, log_user_activity_id, log_user_activity_ip, activity_code, module_name, module, instance,
       CAST((SELECT max(CAST("Date" AS DATE)) FROM van_load_header) + 1 AS TIMESTAMP) + INTERVAL 7 HOUR
           AS ingestion_timestamp
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY code, modified_date, module, instance
        ORDER BY description ASC NULLS LAST, active ASC NULLS LAST, creator_code ASC NULLS LAST, creator_name ASC NULLS LAST, created_date ASC NULLS LAST, modified_by ASC NULLS LAST, editor_code ASC NULLS LAST, editor_name ASC NULLS LAST, log_user_activity_id ASC NULLS LAST, log_user_activity_ip ASC NULLS LAST, activity_code ASC NULLS LAST, module_name ASC NULLS LAST) AS rn
    FROM feeds
) WHERE rn = 1
