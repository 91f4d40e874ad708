-- Active orders of the latest load day on active cost-centre-561 routes,
-- per line and matching product and unit row (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS d FROM van_load_header),
labels AS (
    SELECT r.Retailer_Id, r.Instance, max(r.Retailer_Code) AS retailer_code, max(r.Retailer_Name) AS retailer_name
    FROM retailer r
    WHERE r.Active AND EXISTS (SELECT 1 FROM list_value l WHERE l.Lov_Id = r.Format_Channel_Id
                                                          AND l.Instance = r.Instance AND l.Active)
    GROUP BY r.Retailer_Id, r.Instance
)
SELECT c.Sales_Center_Code AS sc_code, r.Route_Code AS route_code, CAST(h."Date" AS DATE) AS order_date,
       CAST(h.Delivery_Date AS DATE) AS delivery_date, h.Order_Number AS order_number,
       t.retailer_code, t.retailer_name, p.Product_Code AS product_code,
       p.Short_Description || ' ' || p.Bar_Code AS product_label, d.Line_Value AS amount,
       CASE WHEN lv.Lov_name = 'TRAY' THEN d.Qty ELSE 0 END AS tray,
       CASE WHEN lv.Lov_name = 'BAG' THEN d.Qty ELSE 0 END AS bag,
       CASE WHEN lv.Lov_name = 'PIECE' THEN d.Qty ELSE 0 END AS piece
FROM sales_order_header h
JOIN sales_center c ON h.Sales_Center_Id = c.Sales_Center_Id AND h.Instance = c.Instance AND c.Active
JOIN route r ON h.Route_Id = r.Route_Id AND r.Sales_Center_Id = c.Sales_Center_Id AND h.Instance = r.Instance
            AND r.Active AND r.Cost_Center = '561'
LEFT JOIN sales_order_detail d ON h.Sales_Order_Header_Id = d.Sales_Order_Header_Id AND h.Instance = d.Instance
LEFT JOIN product p ON d.Product_Id = p.Product_Id AND d.Instance = p.Instance AND p.Active = d.Active
LEFT JOIN list_value lv ON d.Uom_Id = lv.Lov_Id AND d.Instance = lv.Instance AND lv.Active = d.Active
LEFT JOIN labels t ON h.Retailer_Id = t.Retailer_Id AND h.Instance = t.Instance
WHERE h.Active AND CAST(h."Date" AS DATE) = (SELECT d FROM run)
