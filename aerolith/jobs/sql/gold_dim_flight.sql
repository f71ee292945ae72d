WITH {{gold}}
SELECT * FROM gdf
