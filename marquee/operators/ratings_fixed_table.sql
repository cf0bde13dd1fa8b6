SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (
        PARTITION BY tconst ORDER BY coalesce(numVotes, -1) DESC, averageRating DESC
    ) AS rn
    FROM title_ratings
    WHERE tconst IS NOT NULL AND averageRating IS NOT NULL
) WHERE rn = 1
