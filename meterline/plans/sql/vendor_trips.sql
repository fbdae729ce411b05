SELECT vendor_name, CAST(count(*) AS BIGINT) AS trips FROM star GROUP BY vendor_name HAVING count(*) >= 200000
