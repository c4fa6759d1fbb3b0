-- One record per title: attributes, rating, series, people by role and alternative titles.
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
rating_lines AS (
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
),
kept AS (
    SELECT s.* FROM staged s JOIN title_firsts t ON s.title_id = t.title_id AND t.dump_at < s.dump_at
),
ratings AS (
    SELECT title_id, average_rating, num_votes
    FROM (SELECT *, row_number() OVER (PARTITION BY title_id ORDER BY dump_at DESC) AS last_rn FROM kept)
    WHERE last_rn = 1
),
episode_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM episode_feed
    WHERE line_no > 1
),
episode_rows AS (
    SELECT file_name, line_no, dump_at, f[1] AS title_id, nullif(f[2], '\N') AS parent_title_id,
           nullif(f[3], '\N') AS season_text, nullif(f[4], '\N') AS episode_text
    FROM episode_lines
    WHERE len(f) >= 4 AND f[1] <> '\N'
),
kept_episodes AS (
    SELECT e.*, row_number() OVER (PARTITION BY e.title_id ORDER BY e.dump_at, e.file_name, e.line_no) AS rn
    FROM episode_rows e
    JOIN title_firsts t ON e.title_id = t.title_id AND t.dump_at < e.dump_at
    JOIN title_firsts s ON e.parent_title_id = s.title_id AND s.dump_at < e.dump_at
    WHERE (season_text IS NULL OR (regexp_matches(season_text, '^-?[0-9]+$') AND try_cast(season_text AS INTEGER) IS NOT NULL))
      AND (episode_text IS NULL OR (regexp_matches(episode_text, '^-?[0-9]+$') AND try_cast(episode_text AS INTEGER) IS NOT NULL))
),
episodes AS (
    SELECT title_id, parent_title_id, CAST(season_text AS INTEGER) AS season_number,
           CAST(episode_text AS INTEGER) AS episode_number
    FROM kept_episodes WHERE rn = 1
),
crew_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM crew_feed
    WHERE line_no > 1
),
crew_items AS (
    SELECT dump_at, f[1] AS title_id, 'director' AS role, unnest(string_split(f[2], ',')) AS item
    FROM crew_lines WHERE len(f) >= 3 AND f[1] <> '\N' AND f[2] NOT IN ('', '\N')
    UNION ALL
    SELECT dump_at, f[1], 'writer', unnest(string_split(f[3], ','))
    FROM crew_lines WHERE len(f) >= 3 AND f[1] <> '\N' AND f[3] NOT IN ('', '\N')
),
crew_credits AS (
    SELECT dump_at, role, regexp_replace(title_id, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS title_id,
           regexp_replace(item, '^[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+$', '', 'g') AS name_id
    FROM crew_items
),
crew AS (
    SELECT DISTINCT c.title_id, c.name_id, c.role FROM crew_credits c
    JOIN title_firsts t ON c.title_id = t.title_id AND t.dump_at < c.dump_at
    JOIN name_firsts p ON c.name_id = p.name_id AND p.dump_at < c.dump_at
),
akas_lines AS (
    SELECT file_name, line_no, dump_at,
           string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, chr(9)) AS f
    FROM akas_feed
    WHERE line_no > 1
),
akas_rows AS (
    SELECT a.*, f[1] AS title_id, CAST(f[2] AS INTEGER) AS ordering
    FROM akas_lines a
    WHERE len(f) >= 8 AND f[1] <> '\N' AND (regexp_matches(f[2], '^-?[0-9]+$') AND try_cast(f[2] AS INTEGER) IS NOT NULL) AND f[8] IN ('0', '1', '\N')
),
alternative_titles AS (
    SELECT title_id, ordering, nullif(f[3], '\N') AS title, nullif(f[4], '\N') AS region, nullif(f[5], '\N') AS language,
           CASE WHEN f[6] NOT IN ('', '\N') THEN string_split(f[6], ',') END AS types,
           nullif(f[7], '\N') AS attributes, nullif(f[8], '\N') = '1' AS is_original_title
    FROM (
        SELECT a.*, row_number() OVER (PARTITION BY a.title_id, a.ordering ORDER BY a.dump_at, a.file_name, a.line_no) AS rn
        FROM akas_rows a JOIN title_firsts t ON a.title_id = t.title_id AND t.dump_at < a.dump_at
    ) WHERE rn = 1
),
principals_of AS (
    SELECT l.title_id, list({'name_id': l.name_id, 'primary_name': p.primary_name} ORDER BY l.name_id) AS principals
    FROM kept_principals l JOIN name_firsts p USING (name_id) WHERE true GROUP BY l.title_id
),
known_for_of AS (
    SELECT l.title_id, list({'name_id': l.name_id, 'primary_name': p.primary_name} ORDER BY l.name_id) AS known_for
    FROM kept_known_for l JOIN name_firsts p USING (name_id) WHERE true GROUP BY l.title_id
),
directors AS (
    SELECT l.title_id, list({'name_id': l.name_id, 'primary_name': p.primary_name} ORDER BY l.name_id) AS directors
    FROM crew l JOIN name_firsts p USING (name_id) WHERE role = 'director' GROUP BY l.title_id
),
writers AS (
    SELECT l.title_id, list({'name_id': l.name_id, 'primary_name': p.primary_name} ORDER BY l.name_id) AS writers
    FROM crew l JOIN name_firsts p USING (name_id) WHERE role = 'writer' GROUP BY l.title_id
),
names_of AS (
    SELECT title_id, list(DISTINCT title ORDER BY title) AS alternative_titles
    FROM alternative_titles WHERE title IS NOT NULL GROUP BY title_id
)
SELECT t.title_id, t.title_type, t.primary_title, t.start_year, t.genres, e.parent_title_id AS series_id,
       r.average_rating, r.num_votes, coalesce(p.principals, []) AS principals, coalesce(k.known_for, []) AS known_for,
       coalesce(d.directors, []) AS directors, coalesce(w.writers, []) AS writers,
       coalesce(n.alternative_titles, []) AS alternative_titles
FROM title_firsts t
LEFT JOIN episodes e USING (title_id)
LEFT JOIN ratings r USING (title_id)
LEFT JOIN principals_of p USING (title_id)
LEFT JOIN known_for_of k USING (title_id)
LEFT JOIN directors d USING (title_id)
LEFT JOIN writers w USING (title_id)
LEFT JOIN names_of n USING (title_id)
