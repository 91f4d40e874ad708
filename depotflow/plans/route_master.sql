-- Active routes of active depots with a mapped active seller (DuckDB).
SELECT DISTINCT r.Route_Id AS route_id, c.Sales_Center_Code AS sc_code, c.Sales_Center_Name AS sc_name,
       r.Route_Code AS route_code, r.Route_Name AS route_name, r.Cost_Center AS cost_center,
       t.Lov_Code AS route_selling_type, r.Group_Id AS route_type_id, r.Has_Legal_Entity AS multiorg,
       r.Distance AS distance, r.Time_Hrs AS time_in_hrs, r.Instance AS instance, r.Active AS active,
       r.Created_Date AS created_date, r.Modified_Date AS modified_date,
       NULL AS route_supervisor, NULL AS route_type
FROM route r
JOIN sales_center c ON r.Sales_Center_Id = c.Sales_Center_Id AND r.Instance = c.Instance
                   AND c.Active AND c.Sales_Center_Code IS NOT NULL
JOIN user_route_mapping m ON r.Route_Id = m.Route_Id AND r.Sales_Center_Id = m.Sales_Center_Id AND r.Instance = m.Instance
JOIN app_user u ON m.Seller_Id = u.User_Id AND m.Instance = u.Instance AND u.Active
LEFT JOIN (SELECT DISTINCT Lov_Id, Instance, Lov_Code FROM list_value WHERE Lov_Type = 'SELLER_TYPE') t
       ON u.User_Type_Id = t.Lov_Id AND u.Instance = t.Instance
WHERE r.Active
