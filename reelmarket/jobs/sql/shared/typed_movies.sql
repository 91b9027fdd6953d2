-- Catalogue records (load 1) and their updates (load 2) with a real release date.
SELECT * FROM (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d')
                         AND release_date >= '0001'
                    THEN try_cast(release_date AS DATE) END AS release_date,
               CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
               CASE WHEN isfinite(vote_average) THEN vote_average END AS vote_average),
           [piece FOR piece IN list_distinct(string_split(coalesce(genre, ''), ', '))
            IF piece <> ''] AS genres
    FROM (SELECT 1 AS load_no, * FROM movie_rows
          UNION ALL BY NAME
          SELECT 2 AS load_no, * RENAME (update_id AS row_id) FROM movie_updates))
WHERE release_date IS NOT NULL
