SELECT
    division_id, count(*) AS swimmers,
    (SELECT count(*) / count(DISTINCT division_id) FROM swimmers) AS mean_swimmers
FROM swimmers
GROUP BY division_id
HAVING count(*) > (SELECT count(*) / count(DISTINCT division_id) FROM swimmers)
