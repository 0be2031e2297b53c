-- Direct grants per object, plus a view's or table's schema grants as inherited.
WITH e AS (
  SELECT DISTINCT principal, upper(trim(p)) AS privilege, object_kind, object_name
  FROM (SELECT principal, unnest(privileges) AS p, object_kind, object_name FROM grant_requests)
  WHERE p IS NOT NULL),
o AS (SELECT DISTINCT object_kind, object_name FROM e)
SELECT object_kind, object_name, principal, privilege, false AS inherited FROM e
UNION
SELECT o.object_kind, o.object_name, s.principal, s.privilege, true AS inherited
FROM o JOIN e s ON s.object_kind = 'SCHEMA' AND s.object_name = split_part(o.object_name, '.', 1)
WHERE o.object_kind IN ('VIEW', 'TABLE')
