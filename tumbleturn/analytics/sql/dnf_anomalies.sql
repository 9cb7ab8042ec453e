WITH pooled AS (
    SELECT
        swimmer_id, swimmer_name, division_label, count(*) AS races,
        count(*) FILTER (position_result IN ('DNF', 'DSQ')) AS dnf_dsq,
        sum(races) OVER () AS all_races, sum(dnf_dsq) OVER () AS all_failures
    FROM v_race_results
    GROUP BY 1, 2, 3
    HAVING races >= 3
)
SELECT
    * EXCLUDE (all_races, all_failures),
    ((20000 * dnf_dsq + races) // (2 * races)) / 100 AS swimmer_dnf_rate_pct,
    ((20000 * all_failures + all_races) // (2 * all_races)) / 100 AS season_avg_pct
FROM pooled
WHERE dnf_dsq * all_races > all_failures * races
