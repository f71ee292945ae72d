WITH {{gold}},
hubs AS (SELECT source AS hub FROM gdf WHERE source IS NOT NULL UNION SELECT destination FROM gdf WHERE destination IS NOT NULL),
f AS (SELECT hub, count(*) AS n FROM hubs JOIN gdf ON hub IN (source, destination) GROUP BY hub),
b AS (SELECT hub, booking_id FROM hubs JOIN gfb ON hub IN (source, destination)),
bn AS (SELECT hub, count(*) AS n FROM b GROUP BY hub),
p AS (SELECT hub, count(*) AS n, CAST(sum(CAST(amount AS DECIMAL(38,6))) AS DOUBLE) AS revenue
      FROM b JOIN gfp ON b.booking_id = gfp.booking_id GROUP BY hub)
SELECT hub, f.n AS flights, coalesce(bn.n, 0) AS bookings, coalesce(p.n, 0) AS payments, coalesce(revenue, 0.0) AS revenue
FROM hubs JOIN f USING (hub) LEFT JOIN bn USING (hub) LEFT JOIN p USING (hub)
