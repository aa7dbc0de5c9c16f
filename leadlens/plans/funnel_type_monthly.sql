-- Monthly spend, leads and costs per tenant and ad funnel type.
WITH a AS ({ad_daily}),
t AS (
    SELECT *, CASE WHEN upper(coalesce(campaign, '')) LIKE '%CADASTRO%'
                     OR upper(coalesce(campaign, '')) LIKE '%TYPEBO%' THEN 'form'
                   WHEN upper(coalesce(campaign, '')) LIKE '%[MSG%'
                     OR upper(coalesce(campaign, '')) LIKE '%MSG]%'
                     OR upper(coalesce(campaign, '')) LIKE '%WHAT%'
                     OR upper(coalesce(campaign, '')) LIKE '%DIRECT%' THEN 'message'
                   ELSE 'other' END AS funnel,
           date_trunc('month', day)::DATE AS month
    FROM a
)
SELECT tenant, funnel, month, count(DISTINCT source_id) FILTER (WHERE spend > 0) AS ads,
       CAST(sum(spend) AS BIGINT) AS spend, CAST(sum(conversations) AS BIGINT) AS conversations,
       CAST(sum(leads) AS BIGINT) AS leads, CAST(sum(attended) AS BIGINT) AS attended,
       CAST(sum(sales) AS BIGINT) AS sales,
       CASE WHEN sum(leads) <> 0 THEN sum(spend) / sum(leads) END AS cpl,
       CASE WHEN sum(attended) <> 0 THEN sum(spend) / sum(attended) END AS cost_per_attended
FROM t GROUP BY tenant, funnel, month
