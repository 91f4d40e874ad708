-- SKU rows with five levels of active ancestors of the expected level (DuckDB).
WITH n AS (SELECT Product_Id, Product_Parent_Id, Product_Level_Id, Product_Code, Full_Description, Instance
           FROM product WHERE Active)
SELECT s.Product_Id AS product_id, s.Instance AS instance, s.Product_Code AS product_code,
       s.Full_Description AS product_full_desc, s.Short_Description AS product_short_desc,
       l.Product_Code AS line_code, l.Full_Description AS line_name,
       g.Product_Code AS segment_code, g.Full_Description AS segment_name,
       c.Product_Code AS category_code, c.Full_Description AS category_name,
       b.Product_Code AS brand_code, b.Full_Description AS brand_name,
       o.Product_Code AS company_code, o.Full_Description AS company_name,
       s.Active AS active
FROM product s
LEFT JOIN n l ON l.Product_Id = s.Product_Parent_Id AND l.Instance = s.Instance AND l.Product_Level_Id = 4
LEFT JOIN n g ON g.Product_Id = l.Product_Parent_Id AND g.Instance = s.Instance AND g.Product_Level_Id = 3
LEFT JOIN n c ON c.Product_Id = g.Product_Parent_Id AND c.Instance = s.Instance AND c.Product_Level_Id = 2
LEFT JOIN n b ON b.Product_Id = c.Product_Parent_Id AND b.Instance = s.Instance AND b.Product_Level_Id = 1
LEFT JOIN n o ON o.Product_Id = b.Product_Parent_Id AND o.Instance = s.Instance AND o.Product_Level_Id = 6
WHERE s.Product_Level_Id = 5
