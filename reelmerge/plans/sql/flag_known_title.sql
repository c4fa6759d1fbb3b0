-- Every well-formed rating line with whether its title is a key of the full title table.
WITH title_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM title_feed
    WHERE line_no > 1
),
title_fields AS (
    SELECT file_name, line_no, dump_at, len(f) AS n,
           nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS title_type,
           nullif(f[3], '\N') AS primary_title, nullif(f[4], '\N') AS original_title,
           nullif(f[5], '\N') AS adult_text, nullif(f[6], '\N') AS start_text,
           nullif(f[7], '\N') AS end_text, nullif(f[8], '\N') AS runtime_text,
           nullif(f[9], '\N') AS genres
    FROM title_lines
),
title_rows AS (
    SELECT file_name, line_no, dump_at, title_id, title_type, primary_title, original_title,
           adult_text = '1' AS is_adult,
           try_cast(start_text AS INTEGER) AS start_year,
           try_cast(end_text AS INTEGER) AS end_year,
           try_cast(runtime_text AS INTEGER) AS runtime_minutes,
           genres
    FROM title_fields
    WHERE n >= 9 AND title_id IS NOT NULL
      AND (adult_text IS NULL OR adult_text IN ('0', '1'))
      AND (start_text IS NULL OR (regexp_matches(start_text, '^-?[0-9]+$') AND try_cast(start_text AS INTEGER) IS NOT NULL))
      AND (end_text IS NULL OR (regexp_matches(end_text, '^-?[0-9]+$') AND try_cast(end_text AS INTEGER) IS NOT NULL))
      AND (runtime_text IS NULL OR (regexp_matches(runtime_text, '^-?[0-9]+$') AND try_cast(runtime_text AS INTEGER) IS NOT NULL))
),
title_firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY dump_at, file_name, line_no) AS rn
        FROM title_rows
    ) WHERE rn = 1
),
rating_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM rating_feed
    WHERE line_no > 1
),
rating_fields AS (
    SELECT file_name, line_no, dump_at, len(f) AS n,
           nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS rating_text, nullif(f[3], '\N') AS votes_text
    FROM rating_lines
),
rating_rows AS (
    SELECT file_name, line_no, dump_at, title_id,
           try_cast(rating_text AS DOUBLE) AS average_rating,
           try_cast(votes_text AS BIGINT) AS num_votes
    FROM rating_fields
    WHERE n >= 3 AND title_id IS NOT NULL
      AND (rating_text IS NULL OR (regexp_matches(rating_text, '^-?[0-9]+\.[0-9]+$') AND try_cast(rating_text AS DOUBLE) IS NOT NULL))
      AND (votes_text IS NULL OR (regexp_matches(votes_text, '^-?[0-9]+$') AND try_cast(votes_text AS BIGINT) IS NOT NULL))
),
staged AS (
    SELECT dump_at, title_id, average_rating, num_votes FROM (
        SELECT *, row_number() OVER (PARTITION BY dump_at, title_id ORDER BY file_name DESC, line_no DESC) AS rn
        FROM rating_rows
    ) WHERE rn = 1
)
SELECT r.file_name, r.line_no, r.title_id, t.title_id IS NOT NULL AS title_known
FROM rating_rows r LEFT JOIN title_firsts t ON r.title_id = t.title_id
