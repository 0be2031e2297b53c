-- Distinct principal, upper-cased trimmed privilege and object of every request.
SELECT DISTINCT principal, upper(trim(p)) AS privilege, object_kind, object_name
FROM (SELECT principal, unnest(privileges) AS p, object_kind, object_name FROM grant_requests)
WHERE p IS NOT NULL
