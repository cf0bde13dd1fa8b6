WITH genre_rows AS (
    SELECT tconst, startYear - startYear % 10 AS decade, unnest(genres) AS genre
    FROM title_basics WHERE startYear IS NOT NULL
)
SELECT decade, genre, count(*) AS n_titles FROM genre_rows GROUP BY decade, genre
