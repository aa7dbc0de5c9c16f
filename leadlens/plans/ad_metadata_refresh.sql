-- Metadata of all ads, with how each differs from the metadata of the rows synced before {since}.
WITH now AS ({ad_metadata}),
old AS (
    WITH ad_spend AS (SELECT * FROM main.ad_spend WHERE synced_at < TIMESTAMP '{since}')
    {ad_metadata}
)
SELECT n.*, CASE WHEN o.source_id IS NULL THEN 'new'
                 WHEN (n.account_id, n.ad_name, n.campaign, n.first_spend_day, n.last_spend_day)
                      IS NOT DISTINCT FROM
                      (o.account_id, o.ad_name, o.campaign, o.first_spend_day, o.last_spend_day) THEN 'same'
                 ELSE 'changed' END AS change
FROM now n LEFT JOIN old o ON n.tenant = o.tenant AND n.source_id = o.source_id
