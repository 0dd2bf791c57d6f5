SELECT region_name, continent, latitude::VARCHAR AS latitude, longitude::VARCHAR AS longitude, place
FROM region_catalog
