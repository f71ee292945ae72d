WITH {{gold}}
SELECT * FROM gfb
