-- Each requested run with its load type, lower-cased and otherwise exact, or NULL when it names no load.
SELECT request_id,
       CASE WHEN lower(ingestion_type) IN ('titles', 'ratings', 'names', 'principals') THEN lower(ingestion_type) END AS load_kind,
       lower(ingestion_type) IN ('titles', 'ratings', 'names', 'principals') AS accepted
FROM load_requests
