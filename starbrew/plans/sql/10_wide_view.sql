-- BI view: every fact row with its place and category spelled out.
CREATE OR REPLACE VIEW brewery_wide AS
SELECT f.*,
       g.city, g.state_province, g.country, g.ingested_at_utc AS geo_ingested_at_utc,
       t.type, t.ingested_at_utc AS type_ingested_at_utc
FROM dim_brewery f
LEFT JOIN dim_geo g ON g.geo_id = f.geo_id
LEFT JOIN dim_type t ON t.type_id = f.type_id;
