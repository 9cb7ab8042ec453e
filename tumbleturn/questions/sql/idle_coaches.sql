SELECT * FROM coaches WHERE coach_id NOT IN (SELECT coach_id FROM divisions)
