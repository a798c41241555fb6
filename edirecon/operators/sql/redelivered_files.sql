-- Paths landed under more than one modification time, and whether the bytes changed.
WITH landed AS (
    SELECT path, modification_time, content FROM response_files
    UNION ALL
    SELECT path, modification_time, content FROM report_files
)
SELECT path,
    count(DISTINCT modification_time) AS versions,
    min(modification_time) AS first_time,
    max(modification_time) AS last_time,
    count(DISTINCT content) > 1 AS content_changed
FROM landed
GROUP BY path
HAVING count(DISTINCT modification_time) >= 2
