-- Active SKUs labelled salable, over raw tables that hold no attribute rows (DuckDB).
SELECT Product_Code, Full_Description, 'Salable', CAST(NULL AS TIMESTAMP), Active, Instance
FROM product
WHERE Product_Level_Id = 5 AND Active
