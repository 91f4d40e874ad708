-- Active level-7 users with depot code and "first last" name (DuckDB).
SELECT c.Sales_Center_Code AS sc_code, u.User_Code AS user_code,
       u.First_Name || ' ' || u.Last_Name AS supervisor,
       u.Active AS active, u.Created_Date AS created_date, u.Modified_Date AS modified_date,
       u.Instance AS instance
FROM app_user u
LEFT JOIN sales_center c ON u.Sales_Center_Id = c.Sales_Center_Id AND u.Instance = c.Instance
WHERE u.User_Position_Level_Id = 7 AND u.Active
