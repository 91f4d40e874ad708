-- Lead time per depot and route type with the latest route change (DuckDB).
SELECT c.Sales_Center_Code AS sc_code, r.Group_Id AS route_type_id, c.Lead_Time AS lead_time,
       r.Instance AS instance, NULL AS route_type, max(r.Modified_Date) AS modified_date
FROM route r
JOIN sales_center c ON r.Sales_Center_Id = c.Sales_Center_Id AND r.Instance = c.Instance
                   AND c.Active AND c.Sales_Center_Code IS NOT NULL
WHERE r.Active AND r.Group_Id IS NOT NULL
GROUP BY ALL
