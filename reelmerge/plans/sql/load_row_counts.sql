-- Per feed and dump: data lines read, malformed and well-formed.
WITH lines AS (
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
    SELECT *, string_split(text, chr(9)) AS f FROM lines
),
checked AS (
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
)
SELECT feed, dump_at, count(*) AS rows_read, count(reason) AS rows_malformed,
       count(*) - count(reason) AS rows_well_formed
FROM checked GROUP BY feed, dump_at
UNION ALL
-- Dumps whose files hold only header lines.
SELECT feed, dump_at, 0, 0, 0 FROM (
    SELECT 'titles' AS feed, dump_at FROM title_feed GROUP BY dump_at HAVING max(line_no) = 1
    UNION ALL SELECT 'names', dump_at FROM person_feed GROUP BY dump_at HAVING max(line_no) = 1
    UNION ALL SELECT 'principals', dump_at FROM credit_feed GROUP BY dump_at HAVING max(line_no) = 1
    UNION ALL SELECT 'ratings', dump_at FROM rating_feed GROUP BY dump_at HAVING max(line_no) = 1
)
