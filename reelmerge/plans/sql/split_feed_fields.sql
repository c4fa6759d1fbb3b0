-- Every data line of the rating feed split into raw tab-separated fields, numbered in load order.
SELECT file_name, line_no,
       row_number() OVER (ORDER BY dump_at, file_name, line_no) AS ord,
       string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS fields
FROM rating_feed
WHERE line_no > 1
