-- The first organisation by name among those that list an OZ article.
SELECT article, min(org) AS owner FROM {{oz_offer_catalog}} GROUP BY article
