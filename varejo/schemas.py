"""Schemas of the tables a load reads and writes.

Column names are the data contract shared with downstream readers, so they
keep the feed's Portuguese names.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 text fields of a delivery, in file order.
RAW_FIELDS = [
    "cod_loja", "loja", "bandeira", "uf", "cnpj", "ano", "mes", "sku",
    "produto", "marca", "fabricante", "segmento", "tamanho", "loja_critica",
    "venda_valor", "venda_unid", "venda_hectolitros", "tickets",
]
BATCH_COL = "localtimestamp"
RAW_COLUMNS = RAW_FIELDS + [BATCH_COL]

# Conformed sell-out fact, in history order (31 columns).
FACT_COLUMNS = [
    "geo", "nom_comercial", "codigo_cdd", "cdd", "uf", "sala", "mesa",
    "codigo_pdv", "cnpj_pdv", "pdv", "n_checkouts", "categoria",
    "tipoembalagem", "tamanho_embalagem", "fabricante", "marca", "familia",
    "versao", "segmento", "pack", "sku_id", "produto", "volume_sem2",
    "faturamento_sem2", "semana2_data", "fonte", "last_upd", "product_id",
    "subfonte", "match_unmatch", "localtimestamp",
]
# The conformed batch before product keys: the fact without product_id and subfonte.
CONFORMED_COLUMNS = [c for c in FACT_COLUMNS if c not in ("product_id", "subfonte")]
# What readers of the publish table see: the fact without the batch id.
PUBLISH_COLUMNS = FACT_COLUMNS[:-1]

_FACT_TYPES = {
    "volume_sem2": T.DoubleType(),
    "faturamento_sem2": T.DoubleType(),
    "semana2_data": T.DateType(),
    "last_upd": T.DateType(),
    "product_id": T.LongType(),
}


def _strings(names, overrides=None):
    overrides = overrides or {}
    return T.StructType([T.StructField(n, overrides.get(n, T.StringType()), True) for n in names])


RAW_SCHEMA = _strings(RAW_COLUMNS)
FACT_SCHEMA = _strings(FACT_COLUMNS, _FACT_TYPES)
CONFORMED_SCHEMA = _strings(CONFORMED_COLUMNS, _FACT_TYPES)
PUBLISH_SCHEMA = _strings(PUBLISH_COLUMNS, _FACT_TYPES)

LOG_COLUMNS = ["sourcefile", "targettable", "semana_fim", "localtimestamp"]
LOG_SCHEMA = _strings(LOG_COLUMNS)

PRODUCT_COLUMNS = ["categoria", "fabr", "marca", "tamanho", "prod", "chave_produto", "last_upd_date", "fonte"]
PRODUCT_SCHEMA = _strings(PRODUCT_COLUMNS, {"chave_produto": T.LongType()})

STORE_COLUMNS = ["cnpj", "nom_geo", "nom_comercial", "cod_operacao", "nom_operacao", "estado", "cod_pdv", "nom_fantasia"]
STORE_SCHEMA = _strings(STORE_COLUMNS)

BRAND_SCHEMA = _strings(["description", "company", "brand"])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

DELIVERY_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("size_bytes", T.LongType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
])

# Totals of one history slice; stores and skus are mergeable sketches of the distinct values.
TOTALS_SCHEMA = T.StructType([
    T.StructField("semana2_data", T.DateType(), True),
    T.StructField("store_bucket", T.IntegerType(), True),
    T.StructField("rows", T.LongType(), True),
    T.StructField("revenue", T.DoubleType(), True),
    T.StructField("volume", T.DoubleType(), True),
    T.StructField("stores", T.BinaryType(), True),
    T.StructField("skus", T.BinaryType(), True),
])

SCHEMAS = {
    "sellout_raw": RAW_SCHEMA,
    "sellout_hist": FACT_SCHEMA,
    "publish": FACT_SCHEMA,
    "load_log": LOG_SCHEMA,
    "pending_log": LOG_SCHEMA,
    "product_dim": PRODUCT_SCHEMA,
    "store_dim": STORE_SCHEMA,
    "brand_map": BRAND_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "delivery_files": DELIVERY_FILES_SCHEMA,
    "slice_totals": TOTALS_SCHEMA,
}

# Number of store buckets per history month.  A restatement can only replace
# history rows of the same month and store, so a load rewrites just the
# (month, store bucket) slices its rows fall in, not whole months.  Fixed for
# the life of a warehouse: it is part of the history's folder layout.
HISTORY_STORE_BUCKETS = 16

# Partition columns of each partitioned table, in folder order.
PARTITIONS = {
    "sellout_raw": [BATCH_COL],
    "sellout_hist": ["semana2_data", "store_bucket"],
    "publish": [BATCH_COL],
}
