-- Typed title rows of every well-formed data line, repeats included.
WITH lines AS (
    SELECT file_name, line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM title_feed
    WHERE line_no > 1
),
decoded AS (
    SELECT file_name, line_no, len(f) AS n,
           nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS title_type,
           nullif(f[3], '\N') AS primary_title, nullif(f[4], '\N') AS original_title,
           nullif(f[5], '\N') AS adult_text, nullif(f[6], '\N') AS start_text,
           nullif(f[7], '\N') AS end_text, nullif(f[8], '\N') AS runtime_text,
           nullif(f[9], '\N') AS genres
    FROM lines
)
SELECT file_name, line_no, title_id, title_type, primary_title, original_title,
       adult_text = '1' AS is_adult,
       try_cast(start_text AS INTEGER) AS start_year,
       try_cast(end_text AS INTEGER) AS end_year,
       try_cast(runtime_text AS INTEGER) AS runtime_minutes,
       genres
FROM decoded
WHERE n >= 9 AND title_id IS NOT NULL
  AND (adult_text IS NULL OR adult_text IN ('0', '1'))
  AND (start_text IS NULL OR (regexp_matches(start_text, '^-?[0-9]+$') AND try_cast(start_text AS INTEGER) IS NOT NULL))
  AND (end_text IS NULL OR (regexp_matches(end_text, '^-?[0-9]+$') AND try_cast(end_text AS INTEGER) IS NOT NULL))
  AND (runtime_text IS NULL OR (regexp_matches(runtime_text, '^-?[0-9]+$') AND try_cast(runtime_text AS INTEGER) IS NOT NULL))
