WITH inside AS (
    SELECT sku, coalesce(sum(stat_sum), 0) AS internal_ads
    FROM wb_ad_stats
    WHERE stat_date BETWEEN $first_day AND $last_day AND sku IS NOT NULL
    GROUP BY sku
), outside AS (
    SELECT wb_sku AS sku,
        sum(amount) FILTER (sheet = 'external_ads') AS external_ads,
        sum(amount) FILTER (sheet = 'blogger_ads') AS blogger_ads,
        sum(amount) FILTER (sheet = 'giveaways') AS giveaways,
        sum(amount) AS outside_ads
    FROM {{dated_sheet_rows}}
    WHERE sheet IN ('external_ads', 'blogger_ads', 'giveaways') AND wb_sku IS NOT NULL
        AND entry_date + 7 BETWEEN $first_day AND $last_day
    GROUP BY wb_sku
)
SELECT sku, internal_ads, coalesce(external_ads, 0) AS external_ads, coalesce(blogger_ads, 0) AS blogger_ads,
    coalesce(giveaways, 0) AS giveaways, coalesce(outside_ads, 0) AS outside_ads
FROM inside FULL JOIN outside USING (sku)
