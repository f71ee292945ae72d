WITH p AS (SELECT *, row_number() OVER () AS _ord FROM passengers),
n AS (SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY _ord) AS _n FROM p),
kept AS (SELECT * FROM n WHERE _n = 1)
SELECT l.passenger_id, l.first_name, l.last_name,
       CASE WHEN l.first_name IS NOT DISTINCT FROM k.first_name AND l.last_name IS NOT DISTINCT FROM k.last_name
             AND l.aadhaar_id IS NOT DISTINCT FROM k.aadhaar_id AND l.email IS NOT DISTINCT FROM k.email
             AND l.phone IS NOT DISTINCT FROM k.phone THEN 'copy'
            WHEN l.aadhaar_id IS NULL OR k.aadhaar_id IS NULL THEN 'unknown'
            WHEN l.aadhaar_id = k.aadhaar_id THEN 'same_person' ELSE 'other_person' END AS kind,
       (SELECT min(o.passenger_id) FROM kept o WHERE o.aadhaar_id = l.aadhaar_id AND o.passenger_id <> l.passenger_id) AS known_as
FROM n l JOIN kept k ON l.passenger_id = k.passenger_id WHERE l._n > 1
