-- Raw rows without exact repeats, with the number of copies.
SELECT source_table, path, modification_time, max(file_name) AS file_name, max(length) AS length,
    content, count(*) AS copies
FROM (
    SELECT 'response_files' AS source_table, path, modification_time, file_name, length, content FROM response_files
    UNION ALL
    SELECT 'report_files' AS source_table, path, modification_time, file_name, length, content FROM report_files)
GROUP BY source_table, path, modification_time, content
