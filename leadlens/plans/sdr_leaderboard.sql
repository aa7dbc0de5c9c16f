-- Ranked lead qualifiers per tenant over the months of [start, end], with a total row.
WITH m AS ({sdr_monthly}),
p AS (
    SELECT tenant, name, sum(leads) AS leads, sum(booked) AS booked, sum(attended) AS attended,
           sum(converted) AS converted
    FROM m WHERE month BETWEEN date_trunc('month', DATE '{start}') AND date_trunc('month', DATE '{end}')
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY tenant ORDER BY booked DESC, name) AS INTEGER) AS position,
           CASE WHEN max(booked) OVER (PARTITION BY tenant) <> 0
                THEN CAST(booked AS DOUBLE) / max(booked) OVER (PARTITION BY tenant) END AS share_of_leader
    FROM p
), u AS (
    SELECT tenant, name, position, leads, booked, attended, converted, share_of_leader,
           NULL::DOUBLE AS booked_pct
    FROM r
    UNION ALL
    SELECT tenant, NULL, NULL, sum(leads), sum(booked), sum(attended), sum(converted), NULL,
           CASE WHEN sum(leads) = 0 THEN 0.0 ELSE 100.0 * sum(booked) / sum(leads) END
    FROM r GROUP BY tenant
), c AS (
    SELECT *, CASE WHEN booked = 0 THEN 0.0 ELSE 100.0 * attended / booked END AS attended_pct,
           CASE WHEN attended = 0 THEN 0.0 ELSE 100.0 * converted / attended END AS conversion_pct
    FROM u
)
SELECT tenant, name, position, CAST(leads AS BIGINT) AS leads, CAST(booked AS BIGINT) AS booked,
       CAST(attended AS BIGINT) AS attended, CAST(converted AS BIGINT) AS converted,
       attended_pct, conversion_pct,
       CASE WHEN conversion_pct >= 50 THEN 'high' WHEN conversion_pct <= 30 THEN 'low' ELSE 'mid' END
           AS conversion_band,
       share_of_leader, booked_pct
FROM c
