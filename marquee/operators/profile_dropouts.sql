WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
rated AS (SELECT tconst, averageRating AS rating FROM title_ratings WHERE averageRating IS NOT NULL)
, candidates AS (
    SELECT nconst FROM name_basics UNION SELECT nconst FROM credits
),
flags AS (
    SELECT c.nconst,
           c.nconst IN (SELECT nconst FROM name_basics) AS has_name,
           c.nconst IN (SELECT nconst FROM credits) AS has_credit,
           c.nconst IN (SELECT cr.nconst FROM credits AS cr JOIN title_basics AS b USING (tconst)) AS has_dated,
           c.nconst IN (SELECT cr.nconst FROM credits AS cr JOIN rated AS r USING (tconst)) AS has_rated,
           c.nconst IN (SELECT a.nconst FROM credits AS a JOIN credits AS b ON a.tconst = b.tconst AND a.nconst <> b.nconst) AS has_co_star
    FROM candidates AS c
)
SELECT nconst,
       CASE WHEN NOT has_name THEN 'no_name_row'
            WHEN NOT has_credit THEN 'no_acting_credit'
            WHEN NOT has_dated THEN 'no_dated_title'
            WHEN NOT has_rated THEN 'no_rated_title'
            WHEN NOT has_co_star THEN 'no_co_star' END AS reason
FROM flags
WHERE NOT (has_name AND has_credit AND has_dated AND has_rated AND has_co_star)
