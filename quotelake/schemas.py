"""Schemas of the tables the library reads and writes, and the column names it uses."""

from pyspark.sql import types as T

# Raw snapshot rows as the extraction lands them (one row per ticker per file).
RAW_SNAPSHOT = T.StructType([
    T.StructField("object_key", T.StringType()),
    T.StructField("file_written_at", T.TimestampType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("longName", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("marketCap", T.LongType()),
    T.StructField("volume", T.LongType()),
    T.StructField("quoteType", T.StringType()),
    T.StructField("regularMarketPrice", T.DoubleType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("dayLow", T.DoubleType()),
    T.StructField("dayHigh", T.DoubleType()),
])

# The ten data columns of one raw snapshot file (no lineage columns).
RAW_FILE = T.StructType([f for f in RAW_SNAPSHOT.fields if f.name not in ("object_key", "file_written_at")])

# Columns every raw file must carry; refinement cannot compute a range without them.
RAW_REQUIRED = ("dayLow", "dayHigh")

# Published (refined) table, in catalog column order; the last four are partition keys.
REFINED = T.StructType([
    T.StructField("nome_completo", T.StringType()),
    T.StructField("setor", T.StringType()),
    T.StructField("capitalizao_mercado", T.DoubleType()),
    T.StructField("volume", T.StringType()),
    T.StructField("tipo_acao", T.StringType()),
    T.StructField("preco_mercado", T.DoubleType()),
    T.StructField("abertura", T.DoubleType()),
    T.StructField("minimo_dia", T.DoubleType()),
    T.StructField("maximo_dia", T.DoubleType()),
    T.StructField("delta_variacao_do_dia", T.DoubleType()),
    T.StructField("delta_variacao_dia_anterior", T.DoubleType()),
    T.StructField("dat_ano_rffc", T.StringType()),
    T.StructField("dat_mes_rffc", T.StringType()),
    T.StructField("dat_dia_rffc", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

REFINED_COLUMNS = [f.name for f in REFINED.fields]
DAY_KEYS = ["dat_ano_rffc", "dat_mes_rffc", "dat_dia_rffc"]
LEAF_KEYS = DAY_KEYS + ["ticker"]
REFINED_DATA_COLUMNS = [c for c in REFINED_COLUMNS if c not in LEAF_KEYS]

# Raw rows conformed to the refined file layout, before the two deltas are derived.
# It has no volume column: the refined files never carry one.
RAW_CONFORMED = T.StructType([
    T.StructField("nome_completo", T.StringType()),
    T.StructField("setor", T.StringType()),
    T.StructField("capitalizao_mercado", T.DoubleType()),
    T.StructField("tipo_acao", T.StringType()),
    T.StructField("preco_mercado", T.DoubleType()),
    T.StructField("abertura", T.DoubleType()),
    T.StructField("minimo_dia", T.DoubleType()),
    T.StructField("maximo_dia", T.DoubleType()),
    T.StructField("dat_ano_rffc", T.StringType()),
    T.StructField("dat_mes_rffc", T.StringType()),
    T.StructField("dat_dia_rffc", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

# Raw name -> published name; the published table keeps these Portuguese names
# (including the misspelt "capitalizao_mercado") because SQL consumers query them.
RENAMES = {
    "longName": "nome_completo",
    "sector": "setor",
    "marketCap": "capitalizao_mercado",
    "quoteType": "tipo_acao",
    "regularMarketPrice": "preco_mercado",
    "open": "abertura",
    "dayLow": "minimo_dia",
    "dayHigh": "maximo_dia",
}

# The nine provider attributes a raw snapshot keeps, in snapshot column order.
SNAPSHOT_ATTRIBUTES = [
    "longName", "sector", "marketCap", "volume", "quoteType",
    "regularMarketPrice", "open", "dayLow", "dayHigh",
]
TEXT_ATTRIBUTES = ["longName", "sector", "quoteType"]
BIGINT_ATTRIBUTES = ["marketCap", "volume"]
DOUBLE_ATTRIBUTES = ["regularMarketPrice", "open", "dayLow", "dayHigh"]
# The measures a payload is expected to carry as numbers.
MEASURE_ATTRIBUTES = ["marketCap", "regularMarketPrice", "open", "dayLow", "dayHigh"]

# Exchange suffix the provider expects after a ticker.
EXCHANGE_SUFFIX = ".SA"

# Source tables of the project, with explicit schemas (never inferred per file).
TICKERS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("lookup_suffix", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("share_class", T.StringType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
])

JOB_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("env", T.StringType()),
    T.StructField("dt_ref", T.StringType()),
    T.StructField("scheduled_for", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("arguments", T.StringType()),
])

FETCH_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
    T.StructField("error", T.StringType()),
])

OBJECT_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

CATALOG_PARTITIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("partition_values", T.ArrayType(T.StringType())),
    T.StructField("created_at", T.TimestampType()),
])

# Storage notification body: a list of records naming a bucket and an object key.
NOTIFICATION = T.StructType([
    T.StructField("Records", T.ArrayType(T.StructType([
        T.StructField("eventTime", T.StringType()),
        T.StructField("eventName", T.StringType()),
        T.StructField("s3", T.StructType([
            T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
            T.StructField("object", T.StructType([
                T.StructField("key", T.StringType()),
                T.StructField("size", T.LongType()),
                T.StructField("sequencer", T.StringType()),
            ])),
        ])),
    ]))),
])

TABLE_SCHEMAS = {
    "tickers": TICKERS,
    "job_runs": JOB_RUNS,
    "fetch_responses": FETCH_RESPONSES,
    "raw_snapshots": RAW_SNAPSHOT,
    "object_events": OBJECT_EVENTS,
    "refined_quotes": REFINED,
    "catalog_partitions": CATALOG_PARTITIONS,
}
