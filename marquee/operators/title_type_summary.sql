SELECT b.titleType, b.startYear - b.startYear % 10 AS decade, count(*) AS n_titles,
       count(r.averageRating) AS n_rated,
       CAST(sum(r.averageRating) AS DOUBLE) / nullif(count(r.averageRating), 0) AS mean_rating
FROM title_basics AS b
LEFT JOIN (SELECT tconst, averageRating FROM title_ratings WHERE averageRating IS NOT NULL) AS r USING (tconst)
WHERE b.startYear IS NOT NULL
GROUP BY 1, 2
