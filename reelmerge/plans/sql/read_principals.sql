-- A title and its raw list of people for every well-formed credit line.
WITH lines AS (
    SELECT file_name, line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM credit_feed
    WHERE line_no > 1
),
decoded AS (
    SELECT file_name, line_no, len(f) AS n, nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS ids_text
    FROM lines
)
SELECT file_name, line_no, title_id,
       CASE WHEN ids_text IS NULL OR ids_text = '' THEN NULL ELSE string_split(ids_text, ',') END AS name_ids
FROM decoded
WHERE n >= 2 AND title_id IS NOT NULL
