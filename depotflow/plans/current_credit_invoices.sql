-- Current credit invoices: per (tenant, number) the version with the
-- greatest Update_date (NULL lowest), kept only when active (DuckDB).
SELECT Invoice_Header_No AS invoice_header_no, Sales_Center_Id AS sales_center_id, Route_Id AS route_id,
       Retailer_Id AS retailer_id, Invoice_Date AS invoice_date, Invoice_Amount AS invoice_amount,
       Paid_Amount AS paid_amount, Pesito_Credit_Amount AS pesito_credit_amount, Visit_Count AS visit_count,
       Pesito_Commission_Amount AS pesito_commission_amount, Balance_Amount AS balance_amount,
       Update_date AS update_date, Instance AS instance, Active AS active
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY Instance, Invoice_Header_No
        ORDER BY Update_date DESC NULLS LAST, Sales_Center_Id DESC NULLS LAST, Route_Id DESC NULLS LAST,
                 Retailer_Id DESC NULLS LAST, Invoice_Date DESC NULLS LAST, Invoice_Amount DESC NULLS LAST,
                 Paid_Amount DESC NULLS LAST, Pesito_Credit_Amount DESC NULLS LAST, Visit_Count DESC NULLS LAST,
                 Pesito_Commission_Amount DESC NULLS LAST, Balance_Amount DESC NULLS LAST, Active DESC NULLS LAST
    ) AS rn
    FROM retailer_due_payment
) WHERE rn = 1 AND Active
