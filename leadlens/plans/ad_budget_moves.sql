-- The weekly verdicts as budget changes, with the money each account frees or needs.
WITH w AS ({weekly_scorecard}), r AS ({red_week_streaks}), m AS (
    SELECT w.*, CASE WHEN action = 'pause' OR action = 'cut_half' AND coalesce(r.pause, false) THEN -100
                     WHEN action = 'cut_half' THEN -50 WHEN action = 'scale_up' THEN 20 ELSE 0 END AS change_pct
    FROM w LEFT JOIN r ON r.tenant = w.tenant AND r.source_id = w.source_id
)
SELECT tenant, account_id, source_id, colour, action, recent_spend, change_pct,
       recent_spend * (100 + change_pct) / 100 AS proposed_spend,
       sum(recent_spend * change_pct) OVER (PARTITION BY tenant, account_id) / 100 AS account_change
FROM m
