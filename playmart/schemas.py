"""Declared schemas of the raw inputs and of the staged and star tables."""

from pyspark.sql import types as T

SONG_RECORD = T.StructType([
    T.StructField("num_songs", T.IntegerType()),
    T.StructField("artist_id", T.StringType()),
    T.StructField("artist_latitude", T.DoubleType()),
    T.StructField("artist_longitude", T.DoubleType()),
    T.StructField("artist_location", T.StringType()),
    T.StructField("artist_name", T.StringType()),
    T.StructField("song_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("duration", T.DoubleType()),
    T.StructField("year", T.IntegerType()),
])

# The catalog as stored: each record with the file it came from and its position there.
SONG_RECORDS = T.StructType(SONG_RECORD.fields + [
    T.StructField("file_path", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
])

# Fields of one page event in the JSON log, in the log's own order.
EVENT_FIELDS = [
    ("artist", T.StringType()), ("auth", T.StringType()), ("firstName", T.StringType()),
    ("gender", T.StringType()), ("itemInSession", T.IntegerType()), ("lastName", T.StringType()),
    ("length", T.DoubleType()), ("level", T.StringType()), ("location", T.StringType()),
    ("method", T.StringType()), ("page", T.StringType()), ("registration", T.DoubleType()),
    ("sessionId", T.LongType()), ("song", T.StringType()), ("status", T.IntegerType()),
    ("ts", T.LongType()), ("userAgent", T.StringType()), ("userId", T.StringType()),
]
EVENT = T.StructType([T.StructField(n, t) for n, t in EVENT_FIELDS])
ACTIVITY_LOG = T.StructType(EVENT.fields + [T.StructField("file_path", T.StringType())])

RAW_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

JSONPATHS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("path", T.StringType()),
])

# Staged events: snake_case names, whole-number decimals, int ids.
STAGED_EVENT_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("first_name", "string"), ("gender", "string"),
    ("item_in_session", "int"), ("last_name", "string"), ("length", "decimal(18,0)"),
    ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "decimal(18,0)"), ("session_id", "int"), ("song", "string"),
    ("status", "int"), ("ts", "bigint"), ("user_agent", "string"), ("user_id", "int"),
]

STAGED_SONG_COLUMNS = [
    ("num_songs", "int"), ("artist_id", "string"), ("artist_latitude", "decimal(18,0)"),
    ("artist_longitude", "decimal(18,0)"), ("artist_location", "string"),
    ("artist_name", "string"), ("song_id", "string"), ("title", "string"),
    ("duration", "decimal(18,0)"), ("year", "int"),
]

# The CSV export: the log's fields without userAgent, in header order.
CSV_HEADER = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
              "level", "location", "method", "page", "registration", "sessionId", "song",
              "status", "ts", "userId"]

CSV_EVENT_COLUMNS = [
    ("artist", "string"), ("auth", "string"), ("first_name", "string"), ("gender", "string"),
    ("item_in_session", "int"), ("last_name", "string"), ("length", "double"),
    ("level", "string"), ("location", "string"), ("method", "string"), ("page", "string"),
    ("registration", "double"), ("session_id", "bigint"), ("song", "string"),
    ("status", "int"), ("ts", "double"), ("user_id", "int"),
]


def ddl(columns) -> str:
    """A DDL string such as 'a string, b int' from (name, type) pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)
