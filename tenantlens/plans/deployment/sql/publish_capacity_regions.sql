SELECT
    continent AS "Continent",
    region_name AS "FabricRegion",
    latitude AS "Latitude",
    longitude AS "Longitude",
    place AS "Location"
FROM region_catalog
