"""Fixed schemas of the input tables and of the typed action log.

Inputs are always read with these schemas instead of inferring them, so a file
with a drifted column type fails loudly at the scan rather than deep inside a
job.
"""

from pyspark.sql import types as T

RAW_ACTIONS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

ID_LIST = T.ArrayType(T.LongType())

ACTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.TimestampType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", ID_LIST),
        T.StructField("order_product_ids", ID_LIST),
        T.StructField("pay_category_ids", ID_LIST),
        T.StructField("pay_product_ids", ID_LIST),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

PRODUCT_INFO = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

CITY_AREA = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        T.StructField("area", T.StringType()),
    ]
)

AD_CLICK_LOG = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

AD_BLACKLIST = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("listed_at", T.TimestampType()),
    ]
)

AD_USER_CLICK_COUNT = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
        T.StructField("click_count", T.LongType()),
    ]
)

AD_CLICKS = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("ad_id", T.LongType()),
    ]
)

# Input table name -> schema, for readers that take a table name.
TABLES = {
    "user_visit_action": RAW_ACTIONS,
    "user_info": USER_INFO,
    "product_info": PRODUCT_INFO,
    "city_area": CITY_AREA,
    "ad_click_log": AD_CLICK_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "ad_user_click_count": AD_USER_CLICK_COUNT,
}
