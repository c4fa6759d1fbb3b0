-- Data lines that repeat an earlier line of the same feed exactly, with the earliest such line.
WITH lines AS (
    SELECT 'titles' AS feed, file_name, line_no, dump_at, line FROM title_feed WHERE line_no > 1
    UNION ALL SELECT 'names', file_name, line_no, dump_at, line FROM person_feed WHERE line_no > 1
    UNION ALL SELECT 'principals', file_name, line_no, dump_at, line FROM credit_feed WHERE line_no > 1
    UNION ALL SELECT 'ratings', file_name, line_no, dump_at, line FROM rating_feed WHERE line_no > 1
),
texts AS (
    SELECT feed, file_name, line_no, dump_at,
           CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM lines
),
ranked AS (
    SELECT *,
           first_value(file_name) OVER w AS first_file_name,
           first_value(line_no) OVER w AS first_line_no,
           row_number() OVER w AS rn
    FROM texts
    WINDOW w AS (PARTITION BY feed, text ORDER BY dump_at, file_name, line_no)
)
SELECT feed, file_name, line_no, first_file_name, first_line_no FROM ranked WHERE rn > 1
