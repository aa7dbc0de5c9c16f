-- Consecutive red weeks up to D for every ad judged at D.
WITH b AS ({weekly_history}),
cur AS (SELECT DISTINCT tenant, source_id FROM b WHERE as_of = DATE '{as_of}'),
reds AS (SELECT tenant, source_id, CAST((DATE '{as_of}' - as_of) // 7 AS INTEGER) AS k
         FROM b WHERE colour = 'red'),
s AS (
    SELECT c.tenant, c.source_id,
           (SELECT CAST(min(g.range) AS INTEGER) FROM range(0, {weeks} + 1) g
            WHERE NOT EXISTS (SELECT 1 FROM reds WHERE reds.tenant = c.tenant
                              AND reds.source_id = c.source_id AND reds.k = g.range)) AS red_weeks
    FROM cur c
)
SELECT tenant, source_id, red_weeks, red_weeks >= 2 AS pause FROM s
