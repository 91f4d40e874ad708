-- Pending van-load lines at depots 02% and 012% up to the latest load day (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS d FROM van_load_header)
SELECT c.Sales_Center_Code AS sc_code, r.Route_Code AS route_code, h.Reference_No AS reference_no,
       CAST(h.Submitted_Date AS DATE) AS "date",
       CASE h.Status WHEN 'A' THEN 'Cargo Aceptado' WHEN 'I' THEN 'Cargo pendiente' ELSE h.Status END AS status,
       h.Allocated_Status AS allocated_status, u.User_Code AS seller_code, u.First_Name || ' ' || u.Last_Name AS seller,
       NULL AS supervisor_code, NULL AS supervisor, p.Product_Code AS product_code,
       p.Short_Description AS short_description, un.Lov_name AS presentation, d.Load_Qty AS load_qty,
       d.Unit_Price AS unit_price, d.Load_Value AS load_value
FROM van_load_header h
JOIN sales_center c ON h.Sales_Center_Id = c.Sales_Center_Id AND h.Instance = c.Instance
LEFT JOIN route r ON h.Route_Id = r.Route_Id AND h.Sales_Center_Id = r.Sales_Center_Id AND h.Instance = r.Instance
LEFT JOIN (SELECT DISTINCT User_Id, Sales_Center_Id, Instance, User_Code, First_Name, Last_Name FROM app_user) u
       ON h.User_Id = u.User_Id AND h.Sales_Center_Id = u.Sales_Center_Id AND h.Instance = u.Instance
LEFT JOIN van_load_detail d ON h.Van_Load_Header_Id = d.Van_Load_Header_Id AND h.Instance = d.Instance
LEFT JOIN product p ON d.Product_Id = p.Product_Id AND d.Instance = p.Instance AND p.Active AND p.Product_Level_Id = 5
LEFT JOIN (SELECT DISTINCT Lov_Id, Instance, Lov_Code, Lov_name FROM list_value WHERE Lov_Type = 'PRODUCT_UOM') un
       ON d.Load_Uom_Id = un.Lov_Id AND d.Instance = un.Instance
WHERE h.Status = 'I' AND CAST(h.Submitted_Date AS DATE) BETWEEN DATE '2024-01-01' AND (SELECT d FROM run) AND (c.Sales_Center_Code LIKE '02%' OR c.Sales_Center_Code LIKE '012%')
