SELECT status, count(*) AS pairs FROM v_nomination_audit GROUP BY ALL
