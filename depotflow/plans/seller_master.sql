-- Active users of active depots with seller type, job position and own routes (DuckDB).
SELECT c.Sales_Center_Code AS sales_center_code, u.User_Code AS employee_code, u.First_Name AS first_name,
       u.Last_Name AS last_name, t.Lov_Code AS seller_type, s.Lov_Code AS user_type,
       trim(u.Flex_2) AS job_position, o.Route_Code AS route_code, u.Instance AS instance
FROM app_user u
JOIN sales_center c ON u.Sales_Center_Id = c.Sales_Center_Id AND u.Instance = c.Instance AND c.Active
LEFT JOIN (SELECT DISTINCT Lov_Id, Instance, Lov_Code FROM list_value WHERE Lov_Type = 'SELLER_TYPE' AND Active) t
       ON u.User_Type_Id = t.Lov_Id AND u.Instance = t.Instance
LEFT JOIN (SELECT m.Seller_Id, m.Instance, r.Route_Code
           FROM user_route_mapping m
           JOIN route r ON m.Route_Id = r.Route_Id AND m.Instance = r.Instance AND r.Active
           WHERE m.Active) o
       ON u.User_Id = o.Seller_Id AND u.Instance = o.Instance
LEFT JOIN (SELECT DISTINCT Instance, Lov_Code FROM list_value
           WHERE Lov_Type = 'TRANSACTION_TYPE' AND Lov_Code = 'SR' AND Active) s ON u.Instance = s.Instance
WHERE u.Active
