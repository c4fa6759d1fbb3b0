-- One staged rating per dump and title: the last line of the title within the dump.
WITH rating_lines AS (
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
SELECT dump_at, title_id, average_rating, num_votes FROM staged
