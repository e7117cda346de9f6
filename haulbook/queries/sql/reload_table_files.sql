SELECT 'csv' AS file_format, * FROM loads UNION ALL SELECT 'json', * FROM loads
