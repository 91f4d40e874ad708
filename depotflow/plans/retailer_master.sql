-- Retailer master over raw tables that hold no channel master, address, contact or
-- location rows (DuckDB), so no channel paths: tax regime decoded, distinct.
WITH lv AS (SELECT * FROM list_value WHERE Active),
regime AS (SELECT DISTINCT Lov_Id, Instance, Lov_Code, Lov_name FROM lv WHERE Lov_Type = 'TAX_SYSTEM_TYPE')
SELECT DISTINCT
    r.Retailer_Code, r.Retailer_Name, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
    NULL, NULL,
    r.Tax_Number, g.Lov_Code, g.Lov_name, r.Active, r.Instance, r.Created_Date, r.Modified_Date
FROM retailer r
LEFT JOIN regime g ON r.Regimen_Fiscal = g.Lov_Id AND r.Instance = g.Instance
