-- Display sequence of the active SKUs (DuckDB).
SELECT Product_Code AS product_code, Sequence AS product_sequence, Instance AS instance,
       Active AS active, Modified_Date AS modified_date
FROM product WHERE Active AND Product_Level_Id = 5
