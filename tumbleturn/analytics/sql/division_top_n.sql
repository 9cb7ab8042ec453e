SELECT * FROM division_leaderboard WHERE division_rank <= 3
