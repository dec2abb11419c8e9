-- Rows stored in a month partition other than the month of their datetime.
SELECT collection, id, year, month, datetime,
       CAST(year(timezone('UTC', datetime)) AS INTEGER) AS dt_year, CAST(month(timezone('UTC', datetime)) AS INTEGER) AS dt_month
FROM archive_items
WHERE datetime IS NOT NULL AND (year(timezone('UTC', datetime)) <> year OR month(timezone('UTC', datetime)) <> month)
