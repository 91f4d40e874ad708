-- Monthly orders, lines and value of every product and every node above it.
WITH RECURSIVE above AS (
  SELECT Instance, Product_Id, Product_Id AS node, Product_Parent_Id AS up, [Product_Id] AS met FROM product
  UNION ALL
  SELECT a.Instance, a.Product_Id, p.Product_Id, p.Product_Parent_Id, list_append(a.met, p.Product_Id)
  FROM above a JOIN product p ON p.Instance = a.Instance AND p.Product_Id = a.up
  WHERE NOT list_contains(a.met, p.Product_Id)
),
lines AS (
  SELECT h.Instance, CAST(date_trunc('month', h.Date) AS DATE) AS month, h.Sales_Order_Header_Id AS id, d.Product_Id, coalesce(d.Line_Value, 0) AS v
  FROM sales_order_detail d JOIN sales_order_header h USING (Sales_Order_Header_Id, Instance)
  WHERE d.Active AND h.Active
)
SELECT l.Instance, l.month, a.node, p.Product_Code, p.Product_Level_Id, count(DISTINCT l.id), count(*), sum(l.v)
FROM lines l
LEFT JOIN above a ON a.Instance = l.Instance AND a.Product_Id = l.Product_Id
LEFT JOIN product p ON p.Instance = a.Instance AND p.Product_Id = a.node
GROUP BY ALL
