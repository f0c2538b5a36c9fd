"""One declared schema per input; inputs are never read with inference."""

from pyspark.sql import types as T

HIT_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_id", T.StringType()),
        T.StructField("process_step", T.StringType()),
        T.StructField("date_time", T.TimestampNTZType()),
    ]
)

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("variation", T.StringType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.LongType()),
        T.StructField("clnt_tenure_yr", T.IntegerType()),
        T.StructField("clnt_tenure_mnth", T.IntegerType()),
        T.StructField("clnt_age", T.DoubleType()),
        T.StructField("gendr", T.StringType()),
        T.StructField("num_accts", T.IntegerType()),
        T.StructField("bal", T.DoubleType()),
        T.StructField("calls_6_mnth", T.IntegerType()),
        T.StructField("logons_6_mnth", T.IntegerType()),
    ]
)

HIT_COLUMNS = tuple(HIT_SCHEMA.fieldNames())
