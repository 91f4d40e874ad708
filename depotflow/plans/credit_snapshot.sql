-- Newest version of each credit invoice, kept when it and its depot, route
-- and some mapped seller are active; stamped with the latest load day (DuckDB).
WITH run AS (SELECT max(CAST("Date" AS DATE)) AS d FROM van_load_header),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY Instance, Invoice_Header_No
        ORDER BY Update_date DESC NULLS LAST, Sales_Center_Id DESC NULLS LAST, Route_Id DESC NULLS LAST,
                 Retailer_Id DESC NULLS LAST, Invoice_Date DESC NULLS LAST, Invoice_Amount DESC NULLS LAST,
                 Paid_Amount DESC NULLS LAST, Pesito_Credit_Amount DESC NULLS LAST, Visit_Count DESC NULLS LAST,
                 Pesito_Commission_Amount DESC NULLS LAST, Balance_Amount DESC NULLS LAST, Active DESC NULLS LAST
    ) AS rn
    FROM retailer_due_payment
)
SELECT DISTINCT p.Instance AS instance, c.Sales_Center_Code AS sales_center_code, r.Route_Code AS route_code,
       r.Active AS route_active, s.Retailer_Code AS retailer_code, s.Retailer_Name AS retailer_name,
       '#' || p.Invoice_Header_No AS invoice_no, CAST(p.Invoice_Date AS DATE) AS invoice_date,
       p.Invoice_Amount AS invoice_amount, p.Paid_Amount AS receipt_amount,
       p.Pesito_Credit_Amount AS pending_commissions, p.Visit_Count AS visit_number,
       p.Pesito_Commission_Amount AS paid_commission_only,
       p.Paid_Amount + p.Pesito_Commission_Amount AS paid_with_commission,
       p.Balance_Amount - p.Pesito_Credit_Amount AS credit_balance,
       p.Paid_Amount AS accumulated_paid_amount, (SELECT d FROM run) AS storeday
FROM ranked p
JOIN sales_center c ON p.Sales_Center_Id = c.Sales_Center_Id AND p.Instance = c.Instance AND c.Active
JOIN route r ON p.Route_Id = r.Route_Id AND p.Sales_Center_Id = r.Sales_Center_Id AND p.Instance = r.Instance AND r.Active
LEFT JOIN retailer s ON p.Retailer_Id = s.Retailer_Id AND p.Instance = s.Instance
WHERE p.rn = 1 AND p.Active
  AND EXISTS (SELECT 1 FROM user_route_mapping m JOIN app_user u ON m.Seller_Id = u.User_Id AND m.Instance = u.Instance
              WHERE u.Active AND m.Route_Id = r.Route_Id AND m.Sales_Center_Id = r.Sales_Center_Id AND m.Instance = r.Instance)
