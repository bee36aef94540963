"""Schemas of the purchase fact table, the event lines and the geo dimensions."""

from pyspark.sql import types as T

PURCHASE_COLUMNS = ["product_name", "price", "purchase_date", "product_category",
                    "ip_address", "year", "month", "day"]

# Typed purchase table, one row per purchase line, partitioned by the stated day.
PURCHASES = T.StructType([
    T.StructField("product_name", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("purchase_date", T.TimestampNTZType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# The five fields of a landed event line, without the day partition.
EVENT_FIELDS = T.StructType(PURCHASES.fields[:5])

# Raw lines of the event stream.
EVENT_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("value", T.StringType()),
])

# IPv4 CIDR blocks and their locations.
NETWORKS = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("geoname_id", T.LongType()),
    T.StructField("registered_country_geoname_id", T.LongType()),
    T.StructField("represented_country_geoname_id", T.LongType()),
    T.StructField("is_anonymous_proxy", T.IntegerType()),
    T.StructField("is_satellite_provider", T.IntegerType()),
])

# Locations: countries and continents.
COUNTRIES = T.StructType([
    T.StructField("geoname_id", T.LongType()),
    T.StructField("locale_code", T.StringType()),
    T.StructField("continent_code", T.StringType()),
    T.StructField("continent_name", T.StringType()),
    T.StructField("country_iso_code", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("is_in_european_union", T.IntegerType()),
])
