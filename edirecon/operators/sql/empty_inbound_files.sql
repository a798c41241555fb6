-- Landed versions with zero bytes in either raw table.
SELECT DISTINCT 'response_files' AS source_table, path, modification_time, file_name
FROM response_files WHERE octet_length(content) = 0
UNION
SELECT DISTINCT 'report_files' AS source_table, path, modification_time, file_name
FROM report_files WHERE octet_length(content) = 0
