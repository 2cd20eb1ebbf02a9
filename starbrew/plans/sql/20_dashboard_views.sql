-- BI views: breweries per country and category, and rows whose lookups failed.
CREATE OR REPLACE VIEW breweries_by_country_type AS
SELECT country, type, count(*) AS breweries
FROM brewery_wide
WHERE country IS NOT NULL AND type IS NOT NULL
GROUP BY country, type;

CREATE OR REPLACE VIEW lookup_gaps AS
SELECT brewery_id, type_id IS NULL AS missing_type, geo_id IS NULL AS missing_geo
FROM dim_brewery
WHERE type_id IS NULL OR geo_id IS NULL;
