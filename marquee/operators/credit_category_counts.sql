SELECT category, count(*) AS n_credits, coalesce(category IN ('actor', 'actress', 'self'), false) AS is_acting
FROM title_principals GROUP BY category
