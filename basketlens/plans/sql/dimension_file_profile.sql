WITH v AS (
  SELECT 'ip_networks' AS table_name, UNNEST([1, 2, 3, 4, 5, 6]) AS position,
    UNNEST(['network', 'geoname_id', 'registered_country_geoname_id', 'represented_country_geoname_id', 'is_anonymous_proxy', 'is_satellite_provider']) AS column_name,
    UNNEST([network, geoname_id::VARCHAR, registered_country_geoname_id::VARCHAR, represented_country_geoname_id::VARCHAR, is_anonymous_proxy::VARCHAR, is_satellite_provider::VARCHAR]) AS value
  FROM ip_networks
  UNION ALL
  SELECT 'geo_countries', UNNEST([1, 2, 3, 4, 5, 6, 7]),
    UNNEST(['geoname_id', 'locale_code', 'continent_code', 'continent_name', 'country_iso_code', 'country_name', 'is_in_european_union']),
    UNNEST([geoname_id::VARCHAR, locale_code, continent_code, continent_name, country_iso_code, country_name, is_in_european_union::VARCHAR])
  FROM geo_countries),
f AS (SELECT *, NULLIF(value, '') AS x FROM v)
SELECT table_name, position, column_name,
  CASE WHEN COUNT(x) = 0 THEN 'string' WHEN bool_and(x IS NULL OR regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL) THEN 'bigint'
       WHEN bool_and(regexp_full_match(x, '-?[0-9]+([.][0-9]+)?')) THEN 'double' ELSE 'string' END AS column_type,
  COUNT(x) AS filled, COUNT(DISTINCT x) AS distinct_values
FROM f GROUP BY 1, 2, 3
