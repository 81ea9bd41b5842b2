-- One row per application and rule that has a value.
UNPIVOT (SELECT application_id, COLUMNS('^rule_') FROM applications)
ON COLUMNS('^rule_') INTO NAME rule VALUE category
