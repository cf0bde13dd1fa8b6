WITH worked_on AS (
    SELECT nconst, tconst,
           coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
           coalesce(list_sort(list(DISTINCT characters) FILTER (WHERE characters IS NOT NULL)), []) AS roles
    FROM title_principals WHERE nconst IS NOT NULL GROUP BY nconst, tconst
)
SELECT w.nconst, w.tconst, primaryName AS name, primaryTitle AS title, titleType AS title_type,
       startYear AS start_year, averageRating AS rating, categories, roles
FROM worked_on AS w
LEFT JOIN name_basics AS n ON w.nconst = n.nconst
LEFT JOIN title_basics AS b ON w.tconst = b.tconst
LEFT JOIN title_ratings AS r ON w.tconst = r.tconst
