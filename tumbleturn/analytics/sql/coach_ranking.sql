SELECT
    rank() OVER (ORDER BY points_per_swimmer DESC NULLS LAST) AS points_rank,
    * EXCLUDE (races_entered, races_completed, dnf_dsq)
FROM v_coach_scorecard
