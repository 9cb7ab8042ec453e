SELECT *, dense_rank() OVER (PARTITION BY swimmer_id ORDER BY points DESC NULLS LAST) AS stroke_rank
FROM (
    SELECT swimmer_id, stroke_type, sum(points)::BIGINT AS points FROM v_race_results GROUP BY ALL
)
