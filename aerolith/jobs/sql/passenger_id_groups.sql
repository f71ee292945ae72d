WITH RECURSIVE seen AS (
  SELECT DISTINCT passenger_id AS id, aadhaar_id AS person FROM passengers
  WHERE passenger_id IS NOT NULL AND regexp_full_match(aadhaar_id, '[0-9]{12}')),
reach(id, other) AS (
  SELECT id, id FROM seen
  UNION
  SELECT r.id, b.id FROM reach r JOIN seen a ON a.id = r.other JOIN seen b ON b.person = a.person),
named AS (SELECT id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY id)
SELECT group_id, id AS passenger_id, group_size,
       (SELECT count(DISTINCT s.person) FROM seen s JOIN named m ON m.id = s.id WHERE m.group_id = named.group_id) AS people
FROM named WHERE group_size > 1
