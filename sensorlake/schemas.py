"""Table schemas, column orders and key columns of every source and target."""

from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BinaryType()


def struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Typed motion record, in sink order.
MOTION = struct(("sensor", S), ("usid", I), ("action", S), ("ts", L), ("x", D), ("y", D), ("z", D))
MOTION_COLUMNS = [f.name for f in MOTION.fields]

# Typed weather record, in sink order: three text columns, then eight numbers.
WEATHER = struct(("indicativo", S), ("nombre", S), ("provincia", S), ("altitud", I), ("tmed", D),
                 ("prec", D), ("dir", I), ("velmedia", D), ("racha", D), ("hrmedia", I), ("sol", D))
WEATHER_COLUMNS = [f.name for f in WEATHER.fields]
WEATHER_TEXT = ["indicativo", "nombre", "provincia"]
WEATHER_INT = ["altitud", "dir", "hrmedia"]
WEATHER_DOUBLE = ["tmed", "prec", "velmedia", "racha", "sol"]

# Raw line tables: one row per line of a text or CSV file.
LINES = struct(("path", S), ("line_no", I), ("value", S))

# Broker records of the message topics.
TOPIC_MESSAGES = struct(("topic", S), ("part_no", I), ("msg_offset", L), ("arrival_time", TS), ("payload", B))

# Broker records whose producers set keys and headers.
KEYED_MESSAGES = struct(("topic", S), ("part_no", L), ("msg_offset", L), ("arrival_time", TS), ("msg_key", B),
                        ("headers", T.ArrayType(struct(("name", S), ("value", S)))), ("payload", B))

SIGNAL_MEASURES = ["avg_magnitude", "sma", "std_x", "std_y", "std_z", "range_x", "range_y", "range_z",
                   "unique_users", "sample_cnt"]
SIGNAL_STATS_COLUMNS = ["sensor", "action"] + SIGNAL_MEASURES + ["window_start"]
SIGNAL_KEY = ["sensor", "action", "window_start"]

ACTIVITY_COUNT_COLUMNS = ["sensor", "action", "cnt", "window_start"]
ACTIVITY_KEY = SIGNAL_KEY

PROVINCE_STATS_COLUMNS = ["provincia", "window_end", "num_lecturas", "tmed_promedio", "prec_acumulada",
                          "racha_maxima"]
PROVINCE_KEY = ["provincia", "window_end"]

STAT_WRITES = struct(("write_id", L), ("batch_id", L), ("written_at", TS), ("sensor", S), ("action", S),
                     ("window_start", TS), ("avg_magnitude", D), ("sma", D), ("std_x", D), ("std_y", D),
                     ("std_z", D), ("range_x", D), ("range_y", D), ("range_z", D), ("unique_users", L),
                     ("sample_cnt", L))

CONSUMER_OFFSETS = struct(("consumer", S), ("topic", S), ("part_no", I), ("next_offset", L),
                          ("committed_at", TS))

# Topic names of the two feeds.
MOTION_TOPIC = "smart"
WEATHER_TOPIC = "aemet"
