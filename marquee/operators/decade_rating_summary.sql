WITH rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL)
SELECT b.startYear - b.startYear % 10 AS decade, count(*) AS n_titles,
       CAST(sum(r.rating) AS DOUBLE) / count(*) AS mean_rating, max(r.rating) AS max_rating
FROM title_basics AS b JOIN rated AS r USING (tconst)
WHERE b.startYear IS NOT NULL
GROUP BY 1
