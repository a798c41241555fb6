-- Work list of both folders from the folder listing.
SELECT DISTINCT
    CASE WHEN l.folder = s.inbox_dir THEN 'order_response' ELSE 'status_report' END AS kind,
    l.fname AS file_name,
    l.folder || '/' || l.fname AS full_path
FROM folder_listing l CROSS JOIN folder_settings s
WHERE l.f = 1
  AND ((l.folder = s.inbox_dir AND starts_with(upper(l.fname), 'ORDRSP')) OR l.folder = s.reports_dir)
