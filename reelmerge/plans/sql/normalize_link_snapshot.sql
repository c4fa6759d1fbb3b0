-- The old store's links as a clean set: trimmed ids, relation codes, rows without a relation dropped.
WITH coded AS (
    SELECT regexp_replace(title_id, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id,
           regexp_replace(name_id, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS name_id,
           CASE
               WHEN relation_type IS NULL OR relation_type = '' THEN NULL
               WHEN regexp_matches(relation_type, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*$')
                   THEN CASE try_cast(regexp_replace(relation_type, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}+]', '', 'g') AS HUGEINT)
                            WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE NULL END
               WHEN upper(relation_type) = 'PRINCIPAL' THEN 1
               WHEN upper(relation_type) = 'KNOWN_FOR' THEN 2
               ELSE NULL
           END::INTEGER AS relation_type
    FROM link_snapshot
)
SELECT DISTINCT title_id, name_id, relation_type FROM coded WHERE relation_type IS NOT NULL
