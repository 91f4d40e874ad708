-- Active sub-chain codes of the National tenant with their event time (DuckDB).
SELECT Lov_Id, Lov_Parent_Id, Lov_Code, Lov_name, Lov_Type, Instance,
       coalesce(Modified_Date, Created_Date) AS event_time
FROM list_value
WHERE Lov_Type = 'SUB_CHAIN_TYPE' AND Instance = 'National' AND Active
