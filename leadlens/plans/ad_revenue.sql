-- Revenue of the leads each ad brought in the matured window, against its spend.
WITH a AS ({ad_daily}),
w AS (
    SELECT tenant, source_id, sum(spend) AS spend, sum(sales) AS sales
    FROM a WHERE day BETWEEN DATE '{as_of}' - INTERVAL 21 DAY AND DATE '{as_of}' - INTERVAL 8 DAY
    GROUP BY 1, 2 HAVING sum(spend) > 0 OR sum(sales) > 0
), r AS (
    SELECT tenant, facebook_source_id AS source_id, sum(coalesce(total_price, 0)) AS revenue
    FROM (SELECT DISTINCT * FROM deals
          WHERE facebook_source_id IS NOT NULL AND converted_at IS NOT NULL
            AND CAST(created_at AS DATE) BETWEEN DATE '{as_of}' - INTERVAL 21 DAY
                                             AND DATE '{as_of}' - INTERVAL 8 DAY)
    GROUP BY 1, 2
)
SELECT w.tenant, w.source_id, CAST(w.spend AS BIGINT) AS spend, CAST(w.sales AS BIGINT) AS sales,
       CAST(coalesce(r.revenue, 0) AS DOUBLE) AS revenue,
       CASE WHEN w.spend <> 0 THEN CAST(coalesce(r.revenue, 0) AS DOUBLE) / w.spend END AS revenue_per_spend
FROM w LEFT JOIN r ON r.tenant = w.tenant AND r.source_id = w.source_id
