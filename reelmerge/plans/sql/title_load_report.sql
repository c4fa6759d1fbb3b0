-- Per title dump: what insert-only loading did with each data line.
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
later AS (
    SELECT r.file_name, r.line_no, r.title_id, r.dump_at,
           list_filter([CASE WHEN r.title_type IS DISTINCT FROM s.title_type THEN 'title_type' END,
                CASE WHEN r.primary_title IS DISTINCT FROM s.primary_title THEN 'primary_title' END,
                CASE WHEN r.original_title IS DISTINCT FROM s.original_title THEN 'original_title' END,
                CASE WHEN r.is_adult IS DISTINCT FROM s.is_adult THEN 'is_adult' END,
                CASE WHEN r.start_year IS DISTINCT FROM s.start_year THEN 'start_year' END,
                CASE WHEN r.end_year IS DISTINCT FROM s.end_year THEN 'end_year' END,
                CASE WHEN r.runtime_minutes IS DISTINCT FROM s.runtime_minutes THEN 'runtime_minutes' END,
                CASE WHEN r.genres IS DISTINCT FROM s.genres THEN 'genres' END], lambda x: x IS NOT NULL) AS changed_fields
    FROM title_rows r JOIN title_firsts s ON r.title_id = s.title_id
    WHERE NOT (r.file_name = s.file_name AND r.line_no = s.line_no)
),
all_lines AS (
    SELECT 'titles' AS feed, 9 AS width, file_name, line_no, dump_at,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM title_feed WHERE line_no > 1
    UNION ALL
    SELECT 'names', 6, file_name, line_no, dump_at,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
    FROM person_feed WHERE line_no > 1
    UNION ALL
    SELECT 'principals', 2, file_name, line_no, dump_at,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
    FROM credit_feed WHERE line_no > 1
    UNION ALL
    SELECT 'ratings', 3, file_name, line_no, dump_at,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END
    FROM rating_feed WHERE line_no > 1
),
split AS (
    SELECT *, string_split(text, chr(9)) AS f FROM all_lines
),
line_checks AS (
    SELECT feed, file_name, line_no, dump_at, text,
           CASE
               WHEN len(f) < width THEN 'short_line'
               WHEN f[1] = '\N' THEN 'null_key'
               WHEN feed = 'titles' AND NOT (
                        (f[5] = '\N' OR f[5] IN ('0', '1'))
                    AND list_bool_and([x = '\N' OR (regexp_matches(x, '^-?[0-9]+$') AND try_cast(x AS INTEGER) IS NOT NULL)
                                       FOR x IN [f[6], f[7], f[8]]])) THEN 'bad_value'
               WHEN feed = 'names' AND NOT
                    list_bool_and([x = '\N' OR (regexp_matches(x, '^-?[0-9]+$') AND try_cast(x AS INTEGER) IS NOT NULL)
                                   FOR x IN [f[3], f[4]]]) THEN 'bad_value'
               WHEN feed = 'ratings' AND NOT (
                        (f[2] = '\N' OR (regexp_matches(f[2], '^-?[0-9]+\.[0-9]+$') AND try_cast(f[2] AS DOUBLE) IS NOT NULL))
                    AND (f[3] = '\N' OR (regexp_matches(f[3], '^-?[0-9]+$') AND try_cast(f[3] AS BIGINT) IS NOT NULL))) THEN 'bad_value'
           END AS reason
    FROM split
),
fates AS (
    SELECT dump_at, 'added' AS fate FROM title_firsts
    UNION ALL SELECT dump_at, CASE WHEN len(changed_fields) > 0 THEN 'refused_changed' ELSE 'refused_same' END FROM later
    UNION ALL SELECT dump_at, 'malformed' FROM line_checks WHERE feed = 'titles' AND reason IS NOT NULL
),
per_dump AS (
    SELECT dump_at, count(*) FILTER (WHERE line_no > 1) AS rows_read FROM title_feed GROUP BY dump_at
)
SELECT d.dump_at, d.rows_read,
       count(f.fate) FILTER (WHERE f.fate = 'malformed') AS malformed,
       count(f.fate) FILTER (WHERE f.fate = 'added') AS added,
       count(f.fate) FILTER (WHERE f.fate = 'refused_same') AS refused_same,
       count(f.fate) FILTER (WHERE f.fate = 'refused_changed') AS refused_changed
FROM per_dump d LEFT JOIN fates f USING (dump_at)
GROUP BY d.dump_at, d.rows_read
