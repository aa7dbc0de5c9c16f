-- Position of each scorecard row by spend, descending, with the verdict tie order.
WITH s AS ({scorecard})
SELECT tenant, source_id,
       CAST(row_number() OVER (PARTITION BY tenant ORDER BY spend DESC,
            CASE colour WHEN 'red' THEN 1 WHEN 'tracking' THEN 2 WHEN 'green' THEN 3
                        WHEN 'yellow' THEN 4 WHEN 'learning' THEN 5 END,
            source_id) AS INTEGER) AS position
FROM s
