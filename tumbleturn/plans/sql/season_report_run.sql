SELECT 'weekly_improvement' AS report, count(*) AS row_count FROM weekly_improvement
UNION ALL SELECT 'division_leaderboard', count(*) FROM division_leaderboard
UNION ALL SELECT 'season_best_times', count(*) FROM season_best_times
UNION ALL SELECT 'running_average', count(*) FROM running_average
UNION ALL SELECT 'coach_ranking', count(*) FROM coach_ranking
UNION ALL SELECT 'nomination_reliability', count(*) FROM nomination_reliability
UNION ALL SELECT 'full_attendance', count(*) FROM full_attendance
UNION ALL SELECT 'weekly_top_performer', count(*) FROM weekly_top_performer
UNION ALL SELECT 'dnf_anomalies', count(*) FROM dnf_anomalies
UNION ALL SELECT 'lane_utilisation', count(*) FROM lane_utilisation
UNION ALL SELECT 'personal_best_weeks', count(*) FROM personal_best_weeks
UNION ALL SELECT 'multi_stroke_tracker', count(*) FROM multi_stroke_tracker
