WITH rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL)
SELECT decade, tconst, title, rating FROM (
    SELECT b.startYear - b.startYear % 10 AS decade, b.tconst, b.primaryTitle AS title, r.rating,
           row_number() OVER (PARTITION BY b.startYear - b.startYear % 10 ORDER BY r.rating DESC, b.tconst) AS rn
    FROM title_basics AS b JOIN rated AS r USING (tconst)
    WHERE b.primaryTitle IS NOT NULL AND b.startYear IS NOT NULL
) WHERE rn = 1
ORDER BY decade DESC
