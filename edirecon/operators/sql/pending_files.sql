-- Landed file versions of either job that are not in the ledger.
WITH candidates AS (
    SELECT DISTINCT 'order_response' AS kind, r.path, r.file_name, r.modification_time
    FROM response_files r CROSS JOIN folder_settings s
    WHERE r.path = s.inbox_dir || '/' || r.file_name AND starts_with(upper(r.file_name), 'ORDRSP')
    UNION
    SELECT DISTINCT 'status_report' AS kind, r.path, r.file_name, r.modification_time
    FROM report_files r CROSS JOIN folder_settings s
    WHERE r.path = s.reports_dir || '/' || r.file_name
)
SELECT c.kind, c.path, c.file_name, c.modification_time
FROM candidates c
WHERE NOT EXISTS (
    SELECT 1 FROM handled_files h WHERE h.path = c.path AND h.modification_time = c.modification_time)
