-- Funnel of each ad from its (greatest) campaign name.
WITH m AS (
    SELECT tenant, source_id, max(ad_campaign_name) AS campaign FROM ad_spend GROUP BY 1, 2
)
SELECT tenant, source_id, campaign,
       CASE WHEN upper(coalesce(campaign, '')) LIKE '%CADASTRO%'
              OR upper(coalesce(campaign, '')) LIKE '%TYPEBO%' THEN 'form'
            WHEN upper(coalesce(campaign, '')) LIKE '%[MSG%'
              OR upper(coalesce(campaign, '')) LIKE '%MSG]%'
              OR upper(coalesce(campaign, '')) LIKE '%WHAT%'
              OR upper(coalesce(campaign, '')) LIKE '%DIRECT%' THEN 'message'
            ELSE 'other' END AS funnel
FROM m
