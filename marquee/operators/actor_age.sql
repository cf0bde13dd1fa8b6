SELECT nconst, primaryName AS name,
       CAST(CASE WHEN birthYear IS NULL THEN 0 ELSE coalesce(deathYear, 2021) - birthYear END AS INTEGER) AS age
FROM name_basics
