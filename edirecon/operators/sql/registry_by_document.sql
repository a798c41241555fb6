-- One registry row per (normalised document number, UTC day of doc_date).
WITH keyed AS (
    SELECT lower(rtrim(doc_name, ' ')) AS name_key,
        CAST(timezone('UTC', doc_date) AS DATE) AS doc_day,
        message_id, doc_id, doc_type, doc_date
    FROM outbound_messages
    WHERE doc_date IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name_key, doc_day ORDER BY doc_date DESC, message_id DESC) AS rn
    FROM keyed
)
SELECT name_key, doc_day,
    max(CASE WHEN rn = 1 THEN message_id END) AS message_id,
    max(CASE WHEN rn = 1 THEN doc_id END) AS doc_id,
    max(CASE WHEN rn = 1 THEN doc_type END) AS doc_type,
    count(DISTINCT message_id) AS n_messages,
    count(DISTINCT doc_id) AS n_docs
FROM ranked
GROUP BY name_key, doc_day
