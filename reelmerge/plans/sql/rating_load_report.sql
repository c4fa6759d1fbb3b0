-- Per rating dump: lines read, malformed, staged ratings and what the upsert did with each.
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
),
checked AS (
    SELECT s.*, t.title_id IS NOT NULL AND t.dump_at < s.dump_at AS kept
    FROM staged s LEFT JOIN title_firsts t ON s.title_id = t.title_id
),
classified AS (
    SELECT dump_at, title_id, average_rating, num_votes,
           CASE WHEN prev IS NULL THEN 'inserted'
                WHEN prev.average_rating IS DISTINCT FROM average_rating OR prev.num_votes IS DISTINCT FROM num_votes THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM (
        SELECT *, lag({'average_rating': average_rating, 'num_votes': num_votes}) OVER (PARTITION BY title_id ORDER BY dump_at) AS prev
        FROM checked WHERE kept
    )
    UNION ALL
    SELECT dump_at, title_id, average_rating, num_votes, 'orphan' FROM checked WHERE NOT kept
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
per_dump AS (
    SELECT dump_at, count(*) FILTER (WHERE line_no > 1) AS rows_read FROM rating_feed GROUP BY dump_at
),
malformed AS (
    SELECT dump_at, count(*) AS malformed FROM line_checks WHERE feed = 'ratings' AND reason IS NOT NULL GROUP BY dump_at
),
fates AS (
    SELECT dump_at, count(*) AS staged,
           count(*) FILTER (WHERE change = 'orphan') AS orphans,
           count(*) FILTER (WHERE change = 'inserted') AS inserted,
           count(*) FILTER (WHERE change = 'updated') AS updated,
           count(*) FILTER (WHERE change = 'unchanged') AS unchanged
    FROM classified GROUP BY dump_at
)
SELECT d.dump_at, d.rows_read, coalesce(m.malformed, 0) AS malformed, coalesce(f.staged, 0) AS staged,
       coalesce(f.orphans, 0) AS orphans, coalesce(f.inserted, 0) AS inserted,
       coalesce(f.updated, 0) AS updated, coalesce(f.unchanged, 0) AS unchanged
FROM per_dump d LEFT JOIN malformed m USING (dump_at) LEFT JOIN fates f USING (dump_at)
