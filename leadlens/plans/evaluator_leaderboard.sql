-- Ranked evaluators per tenant over the months of [start, end], with a total row.
WITH m AS ({evaluator_monthly}),
p AS (
    SELECT tenant, name, sum(evaluations) AS evaluations, sum(attended) AS attended,
           sum(converted) AS converted, sum(revenue) AS revenue
    FROM m WHERE month BETWEEN date_trunc('month', DATE '{start}') AND date_trunc('month', DATE '{end}')
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY tenant ORDER BY converted DESC, name) AS INTEGER) AS position,
           CASE WHEN max(converted) OVER (PARTITION BY tenant) <> 0
                THEN CAST(converted AS DOUBLE) / max(converted) OVER (PARTITION BY tenant) END AS share_of_leader
    FROM p
), u AS (
    SELECT tenant, name, position, evaluations, attended, converted, revenue, share_of_leader,
           NULL::DOUBLE AS attended_pct
    FROM r
    UNION ALL
    SELECT tenant, NULL, NULL, sum(evaluations), sum(attended), sum(converted), sum(revenue), NULL,
           CASE WHEN sum(evaluations) = 0 THEN 0.0 ELSE 100.0 * sum(attended) / sum(evaluations) END
    FROM r GROUP BY tenant
), c AS (
    SELECT *, CASE WHEN attended = 0 THEN 0.0 ELSE 100.0 * converted / attended END AS conversion_pct
    FROM u
)
SELECT tenant, name, position, CAST(evaluations AS BIGINT) AS evaluations,
       CAST(attended AS BIGINT) AS attended, CAST(converted AS BIGINT) AS converted,
       CAST(revenue AS DOUBLE) AS revenue, conversion_pct,
       CASE WHEN conversion_pct >= 55 THEN 'high' WHEN conversion_pct <= 35 THEN 'low' ELSE 'mid' END
           AS conversion_band,
       share_of_leader, attended_pct
FROM c
