-- Well-formed rating rows with at least 1000 votes; a NULL vote count drops the row.
WITH lines AS (
    SELECT file_name, line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM rating_feed
    WHERE line_no > 1
),
decoded AS (
    SELECT file_name, line_no, len(f) AS n,
           nullif(f[1], '\N') AS title_id, nullif(f[2], '\N') AS rating_text, nullif(f[3], '\N') AS votes_text
    FROM lines
),
rows AS (
    SELECT file_name, line_no, title_id,
           try_cast(rating_text AS DOUBLE) AS average_rating,
           try_cast(votes_text AS BIGINT) AS num_votes
    FROM decoded
    WHERE n >= 3 AND title_id IS NOT NULL
      AND (rating_text IS NULL OR (regexp_matches(rating_text, '^-?[0-9]+\.[0-9]+$') AND try_cast(rating_text AS DOUBLE) IS NOT NULL))
      AND (votes_text IS NULL OR (regexp_matches(votes_text, '^-?[0-9]+$') AND try_cast(votes_text AS BIGINT) IS NOT NULL))
)
SELECT * FROM rows WHERE num_votes >= 1000
