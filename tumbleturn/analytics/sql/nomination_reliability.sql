SELECT
    kept AS nominated_and_raced,
    missed AS nominated_no_show,
    unannounced AS raced_without_nominating,
    ((20000 * missed + kept + missed) // nullif(2 * (kept + missed), 0)) / 100
        AS nomination_no_show_rate_pct
FROM (
    SELECT
        sum((status = 'Nominated and raced')::INTEGER)::BIGINT AS kept,
        sum((status = 'Nominated but did not race')::INTEGER)::BIGINT AS missed,
        count(*) - kept - missed AS unannounced
    FROM v_nomination_audit
)
