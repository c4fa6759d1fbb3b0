-- Relation text to its code: integer text by its value (1 or 2), otherwise the upper-cased, untrimmed
-- name PRINCIPAL or KNOWN_FOR; everything else is NULL.
SELECT row_id,
       CASE
           WHEN relation_type IS NULL OR relation_type = '' THEN NULL
           WHEN regexp_matches(relation_type, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*[+-]?[0-9]+[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]*$')
               THEN CASE try_cast(regexp_replace(relation_type, '[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}+]', '', 'g') AS HUGEINT)
                        WHEN 1 THEN 1 WHEN 2 THEN 2 ELSE NULL END
           WHEN upper(relation_type) = 'PRINCIPAL' THEN 1
           WHEN upper(relation_type) = 'KNOWN_FOR' THEN 2
           ELSE NULL
       END::INTEGER AS relation_code
FROM link_snapshot
