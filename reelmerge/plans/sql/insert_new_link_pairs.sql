-- The link table keyed by (title, person): each pair with the relation of the load that added it first.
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
name_lines AS (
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
),
credit_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM credit_feed
    WHERE line_no > 1
),
credit_rows AS (
    SELECT file_name, line_no, dump_at, nullif(f[1], '\N') AS title_id,
           CASE WHEN nullif(f[2], '\N') IS NULL OR f[2] = '' THEN NULL ELSE string_split(f[2], ',') END AS name_ids
    FROM credit_lines
    WHERE len(f) >= 2 AND nullif(f[1], '\N') IS NOT NULL
),
known_for AS (
    SELECT DISTINCT n.dump_at, regexp_replace(n.known_for_titles[position], '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id, n.name_id, 2 AS relation_type
    FROM name_rows n, range(1, len(n.known_for_titles) + 1) AS r(position)
    WHERE n.known_for_titles IS NOT NULL
),
kept_known_for AS (
    SELECT DISTINCT c.title_id, c.name_id, c.relation_type FROM known_for c
    JOIN title_firsts t ON c.title_id = t.title_id AND t.dump_at < c.dump_at
    JOIN name_firsts p ON c.name_id = p.name_id AND p.dump_at <= c.dump_at
),
principals AS (
    SELECT DISTINCT c.dump_at, regexp_replace(c.title_id, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id, regexp_replace(c.name_ids[position], '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS name_id, 1 AS relation_type
    FROM credit_rows c, range(1, len(c.name_ids) + 1) AS r(position)
    WHERE c.name_ids IS NOT NULL
),
kept_principals AS (
    SELECT DISTINCT c.title_id, c.name_id, c.relation_type FROM principals c
    JOIN title_firsts t ON c.title_id = t.title_id AND t.dump_at < c.dump_at
    JOIN name_firsts p ON c.name_id = p.name_id AND p.dump_at < c.dump_at
),
kept AS (
    SELECT c.dump_at, c.title_id, c.name_id, c.relation_type
    FROM (SELECT * FROM known_for UNION ALL SELECT * FROM principals) c
    JOIN title_firsts t ON c.title_id = t.title_id AND t.dump_at < c.dump_at
    JOIN name_firsts p ON c.name_id = p.name_id
         AND (p.dump_at < c.dump_at OR (c.relation_type = 2 AND p.dump_at = c.dump_at))
),
pair_first AS (
    SELECT title_id, name_id, arg_min(relation_type, dump_at) AS first_relation,
           min(relation_type) AS lo, max(relation_type) AS hi
    FROM kept GROUP BY title_id, name_id
)
SELECT title_id, name_id, first_relation AS relation_type FROM pair_first
