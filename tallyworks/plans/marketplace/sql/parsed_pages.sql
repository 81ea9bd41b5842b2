-- Landed pages with their body as a JSON document, null if it is none.
SELECT *, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS doc FROM api_pages
