WITH genre_rows AS (
    SELECT tconst, startYear - startYear % 10 AS decade, unnest(genres) AS genre
    FROM title_basics WHERE startYear IS NOT NULL
)
, counts AS (SELECT decade, genre, count(*) AS n_titles FROM genre_rows GROUP BY decade, genre)
SELECT decade, genre, n_titles FROM (
    SELECT *, row_number() OVER (PARTITION BY decade ORDER BY n_titles DESC, genre ASC NULLS LAST) AS rn FROM counts
) WHERE rn = 1
ORDER BY decade DESC
