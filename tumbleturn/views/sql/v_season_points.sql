SELECT
    swimmer_id, swimmer_name, division_id, division_label, coach_name,
    ifnull(races_entered, 0) AS races_entered, races_completed,
    ifnull(total_points, 0) AS total_points, ifnull(wins, 0) AS wins, ifnull(dnf_dsq, 0) AS dnf_dsq
FROM v_swimmer_dim
LEFT JOIN swimmer_totals USING (swimmer_id)
