-- One candidate known-for link per listed title of every well-formed person line, title ids trimmed.
WITH name_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM person_feed
    WHERE line_no > 1
),
name_fields AS (
    SELECT file_name, line_no, dump_at, len(f) AS n,
           nullif(f[1], '\N') AS name_id, nullif(f[2], '\N') AS primary_name,
           nullif(f[3], '\N') AS birth_text, nullif(f[4], '\N') AS death_text,
           nullif(f[5], '\N') AS profession_text, nullif(f[6], '\N') AS known_text
    FROM name_lines
),
name_rows AS (
    SELECT file_name, line_no, dump_at, name_id, primary_name,
           try_cast(birth_text AS INTEGER) AS birth_year,
           try_cast(death_text AS INTEGER) AS death_year,
           CASE WHEN profession_text IS NULL OR profession_text = '' THEN NULL ELSE string_split(profession_text, ',') END AS primary_profession,
           CASE WHEN known_text IS NULL OR known_text = '' THEN NULL ELSE string_split(known_text, ',') END AS known_for_titles
    FROM name_fields
    WHERE n >= 6 AND name_id IS NOT NULL
      AND (birth_text IS NULL OR (regexp_matches(birth_text, '^-?[0-9]+$') AND try_cast(birth_text AS INTEGER) IS NOT NULL))
      AND (death_text IS NULL OR (regexp_matches(death_text, '^-?[0-9]+$') AND try_cast(death_text AS INTEGER) IS NOT NULL))
),
name_firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY name_id ORDER BY dump_at, file_name, line_no) AS rn
        FROM name_rows
    ) WHERE rn = 1
)
SELECT file_name, line_no, CAST(position AS INTEGER) AS position, dump_at,
       regexp_replace(known_for_titles[position], '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id, name_id, 2 AS relation_type
FROM name_rows, range(1, len(known_for_titles) + 1) AS r(position)
WHERE known_for_titles IS NOT NULL
