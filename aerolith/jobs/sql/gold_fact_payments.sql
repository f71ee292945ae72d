WITH {{gold}}
SELECT * FROM gfp
