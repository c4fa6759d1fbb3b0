-- Each episode from its first line whose title and series were stored by earlier title dumps.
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
episode_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM episode_feed
    WHERE line_no > 1
),
episode_rows AS (
    SELECT file_name, line_no, dump_at, f[1] AS title_id, nullif(f[2], '\N') AS parent_title_id,
           nullif(f[3], '\N') AS season_text, nullif(f[4], '\N') AS episode_text
    FROM episode_lines
    WHERE len(f) >= 4 AND f[1] <> '\N'
),
kept_episodes AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.title_id ORDER BY e.dump_at, e.file_name, e.line_no) AS rn
    FROM episode_rows e
    JOIN title_firsts t ON e.title_id = t.title_id AND t.dump_at < e.dump_at
    JOIN title_firsts s ON e.parent_title_id = s.title_id AND s.dump_at < e.dump_at
    WHERE (season_text IS NULL OR (regexp_matches(season_text, '^-?[0-9]+$') AND try_cast(season_text AS INTEGER) IS NOT NULL))
      AND (episode_text IS NULL OR (regexp_matches(episode_text, '^-?[0-9]+$') AND try_cast(episode_text AS INTEGER) IS NOT NULL))
),
episodes AS (
    SELECT title_id, parent_title_id, CAST(season_text AS INTEGER) AS season_number,
           CAST(episode_text AS INTEGER) AS episode_number
    FROM kept_episodes WHERE rn = 1
)
SELECT title_id, parent_title_id, season_number, episode_number FROM episodes
