-- Display labels of the default scorecard rows.
WITH s AS ({scorecard})
SELECT tenant, source_id,
       'R$ ' || replace(format('{{:,}}', CAST(round(spend) AS BIGINT)), ',', '.') AS spend_label,
       CASE WHEN recent_spend = 0 THEN '—'
            ELSE 'R$ ' || replace(format('{{:,}}', CAST(round(recent_spend) AS BIGINT)), ',', '.')
       END AS recent_label,
       CASE WHEN cost IS NULL THEN '—'
            ELSE 'R$ ' || replace(format('{{:,}}', CAST(round(cost) AS BIGINT)), ',', '.') END AS cost_label,
       CASE WHEN cpl IS NULL THEN '—'
            ELSE 'R$ ' || regexp_replace(CAST(cpl AS VARCHAR), '\.0$', '') END AS cpl_label,
       CASE WHEN coverage IS NULL THEN '—'
            ELSE regexp_replace(CAST(coverage AS VARCHAR), '\.0$', '') || '%' END AS coverage_label,
       CASE WHEN attended_pct IS NULL THEN '—'
            ELSE regexp_replace(CAST(attended_pct AS VARCHAR), '\.0$', '') || '%' END AS attended_pct_label,
       CASE colour WHEN 'green' THEN 'VERDE' WHEN 'yellow' THEN 'AMARELO' WHEN 'red' THEN 'VERMELHO'
                   WHEN 'learning' THEN 'EM APRENDIZADO' WHEN 'tracking' THEN 'FALHA TRACKING' END
           AS verdict_label
FROM s
