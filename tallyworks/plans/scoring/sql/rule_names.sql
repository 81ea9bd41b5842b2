-- Every rule with its number.
SELECT 'rule_' || number AS rule, number FROM range(1, 171) AS numbers(number)
