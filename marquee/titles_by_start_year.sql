SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, endYear, runtimeMinutes, genres, startYear
FROM title_basics
