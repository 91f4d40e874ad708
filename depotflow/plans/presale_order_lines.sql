-- Pre-sale order lines placed since the latest load day or due since the
-- day after, one row per (tenant, order, product, order date) (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS d FROM van_load_header),
n AS (SELECT * FROM product WHERE Active),
company AS (
    SELECT s.Product_Id, s.Instance, o.Product_Code AS company_code
    FROM product s
    LEFT JOIN n l ON l.Product_Id = s.Product_Parent_Id AND l.Instance = s.Instance AND l.Product_Level_Id = 4
    LEFT JOIN n g ON g.Product_Id = l.Product_Parent_Id AND g.Instance = s.Instance AND g.Product_Level_Id = 3
    LEFT JOIN n c ON c.Product_Id = g.Product_Parent_Id AND c.Instance = s.Instance AND c.Product_Level_Id = 2
    LEFT JOIN n b ON b.Product_Id = c.Product_Parent_Id AND b.Instance = s.Instance AND b.Product_Level_Id = 1
    LEFT JOIN n o ON o.Product_Id = b.Product_Parent_Id AND o.Instance = s.Instance AND o.Product_Level_Id = 6
    WHERE s.Product_Level_Id = 5 AND s.Active
),
x AS (
    SELECT h.Instance AS instance, c.Sales_Center_Code AS sales_center_code, r.Route_Code AS route_code,
           s.Retailer_Code AS retailer_code, h.Order_Number AS order_number, p.Product_Code AS product_code,
           lv.Lov_Code AS uom, CAST(d.Qty AS INTEGER) AS qty, CAST(d.Replacement_Quantity AS INTEGER) AS rqty,
           CAST(h."Date" AS DATE) AS "date", CAST(h.Delivery_Date AS DATE) AS delivery_date,
           m.company_code, CAST(d.Unit_Price AS FLOAT) AS unit_price, CAST(d.Line_Value AS FLOAT) AS line_value
    FROM sales_order_header h
    JOIN app_user u ON h.User_Id = u.User_Id AND h.Instance = u.Instance AND u.Active AND u.User_Type_Id = 911
    LEFT JOIN sales_center c ON h.Sales_Center_Id = c.Sales_Center_Id AND h.Instance = c.Instance AND c.Active
    LEFT JOIN route r ON h.Route_Id = r.Route_Id AND h.Instance = r.Instance AND r.Active
    LEFT JOIN retailer s ON h.Retailer_Id = s.Retailer_Id AND h.Instance = s.Instance AND s.Active
    LEFT JOIN sales_order_detail d ON h.Sales_Order_Header_Id = d.Sales_Order_Header_Id AND h.Instance = d.Instance
    LEFT JOIN product p ON d.Product_Id = p.Product_Id AND d.Instance = p.Instance AND p.Active AND p.Product_Level_Id = 5
    LEFT JOIN company m ON d.Product_Id = m.Product_Id AND d.Instance = m.Instance
    LEFT JOIN list_value lv ON d.Uom_Id = lv.Lov_Id AND d.Instance = lv.Instance AND lv.Active AND lv.Lov_Type = 'PRODUCT_UOM'
    WHERE h.Delivery_Date IS NOT NULL
      AND (CAST(h."Date" AS DATE) >= (SELECT d FROM run) OR CAST(h.Delivery_Date AS DATE) >= (SELECT d FROM run) + 1)
)
SELECT instance, sales_center_code, route_code, retailer_code, order_number, product_code, uom, qty, rqty,
       "date", delivery_date, company_code, unit_price, line_value
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY instance, order_number, product_code, "date"
        ORDER BY sales_center_code ASC NULLS LAST, route_code ASC NULLS LAST, retailer_code ASC NULLS LAST,
                 uom ASC NULLS LAST, qty ASC NULLS LAST, rqty ASC NULLS LAST, delivery_date ASC NULLS LAST,
                 company_code ASC NULLS LAST, unit_price ASC NULLS LAST, line_value ASC NULLS LAST) AS rn
    FROM x
) WHERE rn = 1
