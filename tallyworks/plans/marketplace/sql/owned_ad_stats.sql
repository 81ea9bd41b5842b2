-- Advertising statistics with the organisation that owns their campaign.
SELECT wb_ad_stats.*, coalesce(org, '0') AS org
FROM wb_ad_stats
LEFT JOIN (SELECT external_id, min(organization_id) AS organization_id FROM wb_ad_ids GROUP BY ALL) USING (external_id)
LEFT JOIN {{organisation_labels}} USING (organization_id)
