SELECT b.tconst, b.titleType, b.primaryTitle, b.startYear, r.averageRating, r.numVotes
FROM title_basics AS b JOIN title_ratings AS r USING (tconst)
