-- Every application in segment 'all' and again in its own.
SELECT unnest(['all', CASE WHEN loan_serial = 0 THEN 'first' ELSE 'repeat' END]) AS segment, * FROM {{loan_book}}
