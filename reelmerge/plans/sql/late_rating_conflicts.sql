-- Titles whose last rating differs between dump order and file arrival order.
WITH rating_lines AS (
    SELECT file_name, line_no, dump_at, landed_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM rating_feed
    WHERE line_no > 1
),
rating_fields AS (
    SELECT file_name, line_no, dump_at, landed_at, len(f) AS n,
           nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS rating_text, nullif(f[3], '\N') AS votes_text
    FROM rating_lines
),
rating_rows AS (
    SELECT file_name, line_no, dump_at, landed_at, title_id,
           try_cast(rating_text AS DOUBLE) AS average_rating, try_cast(votes_text AS BIGINT) AS num_votes
    FROM rating_fields
    WHERE n >= 3 AND title_id IS NOT NULL
      AND (rating_text IS NULL OR (regexp_matches(rating_text, '^-?[0-9]+\.[0-9]+$') AND try_cast(rating_text AS DOUBLE) IS NOT NULL))
      AND (votes_text IS NULL OR (regexp_matches(votes_text, '^-?[0-9]+$') AND try_cast(votes_text AS BIGINT) IS NOT NULL))
),
by_dump AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY dump_at DESC, file_name DESC, line_no DESC) AS rn FROM rating_rows) WHERE rn = 1
),
by_arrival AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn FROM rating_rows) WHERE rn = 1
)
SELECT d.title_id, d.average_rating AS dump_average_rating, d.num_votes AS dump_num_votes,
       a.average_rating AS arrival_average_rating, a.num_votes AS arrival_num_votes
FROM by_dump d JOIN by_arrival a ON d.title_id = a.title_id
WHERE d.average_rating IS DISTINCT FROM a.average_rating OR d.num_votes IS DISTINCT FROM a.num_votes
