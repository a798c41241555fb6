-- One registry row per message id: greatest doc_date, then greatest other columns; NULL lowest.
WITH ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY message_id ORDER BY doc_date DESC NULLS LAST,
            doc_id DESC NULLS LAST, doc_type DESC NULLS LAST, doc_name DESC NULLS LAST,
            message_filename DESC NULLS LAST) AS rn,
        count(*) OVER (PARTITION BY message_id) AS n_rows
    FROM outbound_messages
)
SELECT message_id, doc_id, doc_type, doc_name, doc_date, message_filename, n_rows
FROM ranked WHERE rn = 1
