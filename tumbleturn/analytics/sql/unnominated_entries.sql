SELECT * EXCLUDE (status) FROM v_nomination_audit WHERE status = 'Raced but did not nominate'
