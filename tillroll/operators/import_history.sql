WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY tenant_id
                                 ORDER BY started_at DESC, file_name, status, finished_at) AS rank
    FROM import_logs
)
SELECT tenant_id, CAST(rank AS INTEGER) AS rank, file_name, records_count, status, error_message, started_at, finished_at
FROM r WHERE rank <= 10
