-- The names of each title by ordering: the first line of each, once its title was stored by an earlier dump.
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
akas_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM akas_feed
    WHERE line_no > 1
),
akas_rows AS (
    SELECT a.*, f[1] AS title_id, CAST(f[2] AS INTEGER) AS ordering
    FROM akas_lines a
    WHERE len(f) >= 8 AND f[1] <> '\N' AND (regexp_matches(f[2], '^-?[0-9]+$') AND try_cast(f[2] AS INTEGER) IS NOT NULL) AND f[8] IN ('0', '1', '\N')
),
alternative_titles AS (
    SELECT title_id, ordering, nullif(f[3], '\N') AS title, nullif(f[4], '\N') AS region, nullif(f[5], '\N') AS language,
           CASE WHEN f[6] NOT IN ('', '\N') THEN string_split(f[6], ',') END AS types,
           nullif(f[7], '\N') AS attributes, nullif(f[8], '\N') = '1' AS is_original_title
    FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.title_id, a.ordering ORDER BY a.dump_at, a.file_name, a.line_no) AS rn
        FROM akas_rows a JOIN title_firsts t ON a.title_id = t.title_id AND t.dump_at < a.dump_at
    ) WHERE rn = 1
)
SELECT * FROM alternative_titles
