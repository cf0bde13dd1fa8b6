WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL)
SELECT c.nconst, CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating
FROM credits AS c JOIN rated AS r USING (tconst)
GROUP BY c.nconst
