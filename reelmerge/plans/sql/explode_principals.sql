-- One candidate principal link per listed person of every well-formed credit line, both ids trimmed.
WITH credit_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM credit_feed
    WHERE line_no > 1
),
credit_rows AS (
    SELECT file_name, line_no, dump_at, nullif(f[1], '\N') AS title_id,
           CASE WHEN nullif(f[2], '\N') IS NULL OR f[2] = '' THEN NULL ELSE string_split(f[2], ',') END AS name_ids
    FROM credit_lines
    WHERE len(f) >= 2 AND nullif(f[1], '\N') IS NOT NULL
)
SELECT file_name, line_no, CAST(position AS INTEGER) AS position, dump_at,
       regexp_replace(title_id, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id, regexp_replace(name_ids[position], '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS name_id, 1 AS relation_type
FROM credit_rows, range(1, len(name_ids) + 1) AS r(position)
WHERE name_ids IS NOT NULL
