-- Van-load fact for every load day in van_load_header at once, written
-- independently of the Spark plan (DuckDB dialect) to check it.
WITH units AS (
    SELECT DISTINCT Lov_Id, Lov_Code, Lov_name, Instance
    FROM list_value
    WHERE Lov_Type = 'PRODUCT_UOM'
)
SELECT
    c.Sales_Center_Code AS sc_code,
    r.Route_Code AS route_code,
    h.Reference_No AS reference_no,
    CAST(h."Date" AS DATE) AS "date",
    h.Submitted_Date AS "transaction",
    p.Product_Code AS product_code,
    p.Short_Description AS short_description,
    CAST(SUM(CASE WHEN u.Lov_name = 'Tray' THEN d.Load_Qty ELSE 0 END) AS BIGINT) AS tray,
    CAST(SUM(CASE WHEN u.Lov_name = 'Bag' THEN d.Load_Qty ELSE 0 END) AS BIGINT) AS bag,
    CAST(SUM(CASE WHEN u.Lov_name = 'Piece' THEN d.Load_Qty ELSE 0 END) AS BIGINT) AS piece,
    CAST(SUM(d.Load_Value) AS DECIMAL(28, 4)) AS load_value
FROM van_load_header h
LEFT JOIN sales_center c
    ON h.Sales_Center_Id = c.Sales_Center_Id AND h.Instance = c.Instance
LEFT JOIN route r
    ON h.Route_Id = r.Route_Id AND h.Sales_Center_Id = r.Sales_Center_Id AND h.Instance = r.Instance
LEFT JOIN app_user a
    ON h.User_Id = a.User_Id AND h.Sales_Center_Id = a.Sales_Center_Id AND h.Instance = a.Instance
LEFT JOIN van_load_detail d
    ON h.Van_Load_Header_Id = d.Van_Load_Header_Id AND h.Instance = d.Instance
LEFT JOIN product p
    ON d.Product_Id = p.Product_Id AND d.Instance = p.Instance AND p.Product_Level_Id = 5
LEFT JOIN units u
    ON d.Load_Uom_Id = u.Lov_Id AND d.Instance = u.Instance
WHERE h.Status = 'A'
GROUP BY c.Sales_Center_Code, r.Route_Code, h.Reference_No, h."Date", h.Submitted_Date,
         p.Product_Code, p.Short_Description
