-- Product master over raw tables that hold no price or unit-conversion rows (DuckDB):
-- every SKU with its active ancestors, unit code and tray code; no price, tray pack 0,
-- no smallest pack.
WITH anc AS (
    SELECT Product_Id, Product_Parent_Id, Product_Level_Id, Product_Code, Full_Description, Instance
    FROM product WHERE Active
),
unit AS (SELECT DISTINCT Lov_Id, Instance, Lov_Code FROM list_value WHERE Lov_Type = 'PRODUCT_UOM')
SELECT s.Product_Id, s.Product_Code, s.Full_Description, s.Short_Description,
       l.Product_Code, l.Full_Description, sg.Product_Code, sg.Full_Description,
       c.Product_Code, c.Full_Description, b.Product_Code, b.Full_Description,
       o.Product_Code, o.Full_Description,
       'PIECE', 'PIECE', s.Product_Weight, 0, CAST(NULL AS INTEGER), CAST(NULL AS DECIMAL(18, 4)),
       s.Bar_Code, s.Sequence, s.Is_Salable, s.Is_Returnable, t.Product_Code, u.Lov_Code,
       s.Instance, s.Active
FROM product s
LEFT JOIN anc l ON l.Product_Level_Id = 4 AND s.Product_Parent_Id = l.Product_Id AND s.Instance = l.Instance
LEFT JOIN anc sg ON sg.Product_Level_Id = 3 AND l.Product_Parent_Id = sg.Product_Id AND s.Instance = sg.Instance
LEFT JOIN anc c ON c.Product_Level_Id = 2 AND sg.Product_Parent_Id = c.Product_Id AND s.Instance = c.Instance
LEFT JOIN anc b ON b.Product_Level_Id = 1 AND c.Product_Parent_Id = b.Product_Id AND s.Instance = b.Instance
LEFT JOIN anc o ON o.Product_Level_Id = 6 AND b.Product_Parent_Id = o.Product_Id AND s.Instance = o.Instance
LEFT JOIN unit u ON s.Unit_Measure_Id = u.Lov_Id AND s.Instance = u.Instance
LEFT JOIN product t ON s.Mapped_Tray_Id = t.Product_Id AND s.Instance = t.Instance
WHERE s.Product_Level_Id = 5
