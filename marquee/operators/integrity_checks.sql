SELECT 'credit_null_nconst' AS "check", count(*) AS n_rows FROM title_principals WHERE nconst IS NULL
UNION ALL SELECT 'credit_null_category', count(*) FROM title_principals WHERE category IS NULL
UNION ALL SELECT 'credit_unknown_title', count(*) FROM title_principals
    WHERE tconst IS NOT NULL AND tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
UNION ALL SELECT 'credit_unknown_person', count(*) FROM title_principals
    WHERE nconst IS NOT NULL AND nconst NOT IN (SELECT nconst FROM name_basics WHERE nconst IS NOT NULL)
UNION ALL SELECT 'credit_repeated_row', (SELECT count(*) FROM title_principals) - (SELECT count(*) FROM (SELECT DISTINCT * FROM title_principals))
UNION ALL SELECT 'rating_null', count(*) FROM title_ratings WHERE averageRating IS NULL
UNION ALL SELECT 'rating_unknown_title', count(*) FROM title_ratings
    WHERE tconst NOT IN (SELECT tconst FROM title_basics WHERE tconst IS NOT NULL)
UNION ALL SELECT 'title_null_start_year', count(*) FROM title_basics WHERE startYear IS NULL
UNION ALL SELECT 'title_end_before_start', count(*) FROM title_basics WHERE endYear < startYear
UNION ALL SELECT 'person_null_birth_year', count(*) FROM name_basics WHERE birthYear IS NULL
