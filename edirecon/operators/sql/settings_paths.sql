-- Role, depth and sub-folder of every landed version against the configured folders.
WITH versions AS (
    SELECT DISTINCT path, modification_time FROM (
        SELECT path, modification_time FROM response_files
        UNION ALL
        SELECT path, modification_time FROM report_files)
), resolved AS (
    SELECT v.path, v.modification_time,
        CASE WHEN starts_with(v.path, s.inbox_dir || '/') THEN 'inbox'
             WHEN starts_with(v.path, s.reports_dir || '/') THEN 'reports'
             ELSE 'other' END AS role,
        CASE WHEN starts_with(v.path, s.inbox_dir || '/') THEN substr(v.path, length(s.inbox_dir) + 2)
             WHEN starts_with(v.path, s.reports_dir || '/') THEN substr(v.path, length(s.reports_dir) + 2)
        END AS rest
    FROM versions v CROSS JOIN folder_settings s
)
SELECT path, modification_time, role,
    CAST(CASE WHEN rest IS NOT NULL THEN length(rest) - length(replace(rest, '/', '')) + 1 END AS INTEGER) AS depth,
    CASE WHEN rest IS NOT NULL AND strpos(rest, '/') > 0 THEN regexp_extract(rest, '^(.*)/[^/]*$', 1) END AS sub_folder
FROM resolved
