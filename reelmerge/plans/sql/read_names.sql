-- Typed person rows of every well-formed data line, lists split on commas with every item kept.
WITH lines AS (
    SELECT file_name, line_no,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM person_feed
    WHERE line_no > 1
),
decoded AS (
    SELECT file_name, line_no, len(f) AS n,
           nullif(f[1], '\N') AS name_id, nullif(f[2], '\N') AS primary_name,
           nullif(f[3], '\N') AS birth_text, nullif(f[4], '\N') AS death_text,
           nullif(f[5], '\N') AS profession_text, nullif(f[6], '\N') AS known_text
    FROM lines
)
SELECT file_name, line_no, name_id, primary_name,
       try_cast(birth_text AS INTEGER) AS birth_year,
       try_cast(death_text AS INTEGER) AS death_year,
       CASE WHEN profession_text IS NULL OR profession_text = '' THEN NULL ELSE string_split(profession_text, ',') END AS primary_profession,
       CASE WHEN known_text IS NULL OR known_text = '' THEN NULL ELSE string_split(known_text, ',') END AS known_for_titles
FROM decoded
WHERE n >= 6 AND name_id IS NOT NULL
  AND (birth_text IS NULL OR (regexp_matches(birth_text, '^-?[0-9]+$') AND try_cast(birth_text AS INTEGER) IS NOT NULL))
  AND (death_text IS NULL OR (regexp_matches(death_text, '^-?[0-9]+$') AND try_cast(death_text AS INTEGER) IS NOT NULL))
