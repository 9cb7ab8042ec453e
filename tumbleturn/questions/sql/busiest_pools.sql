SELECT pool_location, count(*) AS races, rank() OVER (ORDER BY count(*) DESC) AS pool_rank
FROM races
GROUP BY pool_location
