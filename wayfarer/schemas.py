"""Declared schemas of the raw inputs and of the keyed pickup table.

Every field is nullable: raw files carry missing values, and the schema is applied on
read instead of being inferred.
"""

from pyspark.sql import types as T

FLIGHT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("dofW", T.IntegerType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("dest", T.StringType()),
    T.StructField("crsdephour", T.IntegerType()),
    T.StructField("crsdeptime", T.DoubleType()),
    T.StructField("depdelay", T.DoubleType()),
    T.StructField("crsarrtime", T.DoubleType()),
    T.StructField("arrdelay", T.DoubleType()),
    T.StructField("crselapsedtime", T.DoubleType()),
    T.StructField("dist", T.DoubleType()),
])

PICKUP_SCHEMA = T.StructType([
    T.StructField("dt", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("base", T.StringType()),
])

FIRE_SCHEMA = T.StructType([
    T.StructField("area", T.DoubleType()),
    T.StructField("perimeter", T.DoubleType()),
    T.StructField("firenum", T.DoubleType()),
    T.StructField("fire_id", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("julian", T.IntegerType()),
    T.StructField("gmt", T.IntegerType()),
    T.StructField("temp", T.DoubleType()),
    T.StructField("spix", T.DoubleType()),
    T.StructField("tpix", T.DoubleType()),
    T.StructField("src", T.StringType()),
    T.StructField("sat_src", T.StringType()),
    T.StructField("conf", T.IntegerType()),
    T.StructField("frp", T.DoubleType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

CENTRE_SCHEMA = T.StructType([
    T.StructField("cid", T.IntegerType()),
    T.StructField("clat", T.DoubleType()),
    T.StructField("clon", T.DoubleType()),
])

# The ten model features of a flight, in vector order.
FLIGHT_FEATURES = [
    "carrierIndexed", "destIndexed", "originIndexed", "dofWIndexed", "orig_destIndexed",
    "crsdephour", "crsdeptime", "crsarrtime", "crselapsedtime", "dist",
]

# The five categorical flight fields, in the order their indexes are listed.
FLIGHT_CATEGORIES = ["carrier", "origin", "dest", "dofW", "orig_dest"]
