-- Open credit per shop and age class at the last six month ends: for each month end
-- the newest version of every invoice known by then.
WITH last_month AS (SELECT date_trunc('month', max(Invoice_Date)) AS m FROM retailer_due_payment),
ends AS (
  SELECT CAST(m - to_months(CAST(i AS INTEGER)) + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS as_of
  FROM last_month, range(6) AS r(i)
),
ranked AS (
  SELECT e.as_of, p.*, row_number() OVER (
    PARTITION BY e.as_of, p.Instance, p.Invoice_Header_No
    ORDER BY p.Update_date DESC NULLS LAST, p.Visit_Count DESC, p.Balance_Amount, p.Active, p.Invoice_Date DESC, p.Retailer_Id DESC NULLS LAST
  ) AS place
  FROM ends e JOIN retailer_due_payment p ON p.Update_date IS NULL OR CAST(p.Update_date AS DATE) <= e.as_of
),
counted AS (
  SELECT *, date_diff('day', CAST(Invoice_Date AS DATE), as_of) AS age FROM ranked
  WHERE place = 1 AND Active AND Balance_Amount > 0 AND CAST(Invoice_Date AS DATE) <= as_of
)
SELECT Instance, Retailer_Id, as_of, count(*) AS invoices,
  sum(CASE WHEN age <= 30 THEN Balance_Amount ELSE 0 END),
  sum(CASE WHEN age BETWEEN 31 AND 60 THEN Balance_Amount ELSE 0 END),
  sum(CASE WHEN age BETWEEN 61 AND 90 THEN Balance_Amount ELSE 0 END),
  sum(CASE WHEN age > 90 THEN Balance_Amount ELSE 0 END),
  sum(Balance_Amount), max(age)
FROM counted GROUP BY ALL
