WITH genre_rows AS (
    SELECT tconst, startYear - startYear % 10 AS decade, unnest(genres) AS genre
    FROM title_basics WHERE startYear IS NOT NULL
),
rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL),
credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
counts AS (SELECT nconst, count(*) AS n_titles FROM credits GROUP BY nconst)
, genre_counts AS (SELECT decade, genre, count(*) AS n_titles FROM genre_rows GROUP BY decade, genre),
top_genre AS (
    SELECT decade, genre, n_titles FROM (
        SELECT *, row_number() OVER (PARTITION BY decade ORDER BY n_titles DESC, genre ASC NULLS LAST) AS rn FROM genre_counts
    ) WHERE rn = 1
),
best AS (
    SELECT year, title, rating FROM (
        SELECT b.startYear AS year, b.primaryTitle AS title, r.rating,
               row_number() OVER (PARTITION BY b.startYear ORDER BY r.rating DESC, b.tconst) AS rn
        FROM title_basics AS b JOIN rated AS r USING (tconst)
        WHERE b.primaryTitle IS NOT NULL AND b.startYear IS NOT NULL
    ) WHERE rn = 1
),
top_people AS (SELECT nconst, n_titles FROM counts ORDER BY n_titles DESC, nconst LIMIT 10)
SELECT 'top_genre_per_decade' AS report, CAST(row_number() OVER (ORDER BY decade DESC) AS INTEGER) AS position,
       CAST(decade AS INTEGER) AS group_key, genre AS label, n_titles, CAST(NULL AS DECIMAL(10,1)) AS rating
FROM top_genre
UNION ALL
SELECT 'best_title_per_year', CAST(row_number() OVER (ORDER BY year DESC) AS INTEGER), CAST(year AS INTEGER), title,
       CAST(NULL AS BIGINT), rating
FROM best
UNION ALL
SELECT 'top_actors', CAST(row_number() OVER (ORDER BY n_titles DESC, nconst) AS INTEGER), CAST(NULL AS INTEGER), nconst,
       n_titles, CAST(NULL AS DECIMAL(10,1))
FROM top_people
