-- Per dump file: line counts, header, line ending, arrival and whether a file of a later dump landed first.
WITH lines AS (
    SELECT 'titles' AS feed, * FROM title_feed
    UNION ALL SELECT 'names', * FROM person_feed
    UNION ALL SELECT 'principals', * FROM credit_feed
    UNION ALL SELECT 'ratings', * FROM rating_feed
),
files AS (
    SELECT feed, file_name, min(dump_at) AS dump_at, min(landed_at) AS landed_at, count(*) AS lines,
           max(CASE WHEN line_no = 1 THEN line END) AS header_line,
           bool_and(ends_with(line, chr(13))) AS crlf
    FROM lines GROUP BY feed, file_name
)
SELECT f.feed, f.file_name, f.dump_at, f.landed_at, f.lines, f.lines - 1 AS data_lines,
       CASE WHEN ends_with(f.header_line, chr(13)) THEN left(f.header_line, length(f.header_line) - 1) ELSE f.header_line END AS header,
       f.crlf,
       EXISTS (SELECT 1 FROM files g WHERE g.feed = f.feed AND g.dump_at > f.dump_at AND g.landed_at < f.landed_at) AS late
FROM files f
