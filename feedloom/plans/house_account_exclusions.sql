-- House-like advisor names of the newest vehicle month, excluded or kept by the case-sensitive prefix.
SELECT as_of_date, contact_id, contact_name,
  CASE WHEN starts_with(contact_name, 'House') THEN 'excluded' ELSE 'kept' END AS decision
FROM advisor_overall
WHERE as_of_date = (SELECT max(as_of_date) FROM advisor_vehicle)
  AND starts_with(lower(contact_name), 'house')
