-- Ads added, removed or changed in the weekly scorecard between D-7 and D.
WITH b AS ({weekly_history}),
o AS (SELECT * FROM b WHERE as_of = CAST(DATE '{as_of}' - to_days(7) AS DATE)),
n AS (SELECT * FROM b WHERE as_of = DATE '{as_of}'),
j AS (
    SELECT coalesce(n.tenant, o.tenant) AS tenant, coalesce(n.source_id, o.source_id) AS source_id,
           CASE WHEN o.source_id IS NULL THEN 'added'
                WHEN n.source_id IS NULL THEN 'removed'
                WHEN o.colour IS DISTINCT FROM n.colour OR o.action IS DISTINCT FROM n.action
                  OR o.spend IS DISTINCT FROM n.spend OR o.leads IS DISTINCT FROM n.leads
                  OR o.attended IS DISTINCT FROM n.attended OR o.sales IS DISTINCT FROM n.sales
                  OR o.cost IS DISTINCT FROM n.cost OR o.cpl IS DISTINCT FROM n.cpl
                  OR o.coverage IS DISTINCT FROM n.coverage THEN 'changed' END AS change,
           o.colour AS old_colour, n.colour AS new_colour
    FROM o FULL JOIN n ON o.tenant = n.tenant AND o.source_id = n.source_id
)
SELECT * FROM j WHERE change IS NOT NULL
