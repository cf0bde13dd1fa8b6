WITH credits AS (
    SELECT tconst, nconst FROM title_principals
    WHERE category IN ('actor', 'actress', 'self') AND tconst IS NOT NULL AND nconst IS NOT NULL
),
pairs AS (
    SELECT a.nconst AS nconst, b.nconst AS co_star, a.tconst AS tconst
    FROM credits AS a JOIN credits AS b ON a.tconst = b.tconst AND a.nconst <> b.nconst
)
SELECT nconst, count(*) AS n_entries, count(DISTINCT co_star) AS n_distinct FROM pairs GROUP BY nconst
