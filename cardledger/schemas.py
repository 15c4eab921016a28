"""Fixed schemas, header names and labels of the card-statement warehouse.

Every input is read under an explicit schema: statement text stays text until the
cleaning expressions give it a type, and the warehouse tables have declared types
that the load casts to before it writes.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine column headers of a statement file, in their standard order.
STATEMENT_HEADERS = (
    "Data de Compra",
    "Nome no Cartão",
    "Final do Cartão",
    "Categoria",
    "Descrição",
    "Parcela",
    "Valor (em US$)",
    "Cotação (em R$)",
    "Valor (em R$)",
)

# Staging names given to those nine columns, position by position.
STAGING_COLUMNS = (
    "data_compra",
    "nome_titular",
    "final_cartao",
    "categoria",
    "descricao",
    "parcela_texto",
    "valor_usd_str",
    "cotacao_str",
    "valor_brl_str",
)

HEADER_TO_STAGING = dict(zip(STATEMENT_HEADERS, STAGING_COLUMNS))

# One landed statement line: the file's base name plus the nine texts.
STATEMENT_LINE = T.StructType(
    [T.StructField("arquivo_origem", T.StringType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_COLUMNS]
)

# The landing manifest: one row per statement file.
STATEMENT_FILE = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("id_conta", T.LongType()),
        T.StructField("data_fechamento", T.DateType()),
        T.StructField("recebido_em", T.TimestampNTZType()),
        T.StructField("cabecalho", T.StringType()),
        T.StructField("id_carga", T.LongType()),
    ]
)

# A statement file as received: its base name and whole text.
RECEIVED_FILE = T.StructType([T.StructField("arquivo", T.StringType()), T.StructField("conteudo", T.StringType())])

STORED_HOLDERS = T.StructType(
    [
        T.StructField("id_titular", T.LongType()),
        T.StructField("nome_titular", T.StringType()),
        T.StructField("final_cartao", T.StringType()),
        T.StructField("id_carga", T.LongType()),
    ]
)

STORED_CATEGORIES = T.StructType(
    [
        T.StructField("id_categoria", T.LongType()),
        T.StructField("nome_categoria", T.StringType()),
        T.StructField("id_carga", T.LongType()),
    ]
)

STORED_MERCHANTS = T.StructType(
    [
        T.StructField("id_estabelecimento", T.LongType()),
        T.StructField("nome_estabelecimento", T.StringType()),
        T.StructField("id_carga", T.LongType()),
    ]
)

LOAD_LOG = T.StructType(
    [
        T.StructField("id_carga", T.LongType()),
        T.StructField("arquivo", T.StringType()),
        T.StructField("registros_lidos", T.LongType()),
        T.StructField("registros_cargados", T.LongType()),
        T.StructField("registros_rejeitados", T.LongType()),
        T.StructField("inicio_carga", T.TimestampNTZType()),
        T.StructField("fim_carga", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("observacao", T.StringType()),
    ]
)

# Warehouse tables. Each published row also carries the id_carga of the run that
# wrote it, which is the partition column on disk.
DIM_DATE = T.StructType(
    [
        T.StructField("id_data", T.LongType()),
        T.StructField("data", T.DateType()),
        T.StructField("dia", T.ShortType()),
        T.StructField("mes", T.ShortType()),
        T.StructField("nome_mes", T.StringType()),
        T.StructField("trimestre", T.ShortType()),
        T.StructField("ano", T.ShortType()),
        T.StructField("dia_semana", T.ShortType()),
        T.StructField("nome_dia", T.StringType()),
        T.StructField("eh_fim_semana", T.BooleanType()),
    ]
)

DIM_HOLDER = T.StructType(
    [
        T.StructField("id_titular", T.LongType()),
        T.StructField("nome_titular", T.StringType()),
        T.StructField("final_cartao", T.StringType()),
    ]
)

DIM_CATEGORY = T.StructType(
    [
        T.StructField("id_categoria", T.LongType()),
        T.StructField("nome_categoria", T.StringType()),
    ]
)

DIM_MERCHANT = T.StructType(
    [
        T.StructField("id_estabelecimento", T.LongType()),
        T.StructField("nome_estabelecimento", T.StringType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("id_transacao", T.LongType()),
        T.StructField("id_data", T.LongType()),
        T.StructField("id_titular", T.LongType()),
        T.StructField("id_categoria", T.LongType()),
        T.StructField("id_estabelecimento", T.LongType()),
        T.StructField("valor_brl", T.DecimalType(12, 2)),
        T.StructField("valor_usd", T.DecimalType(12, 2)),
        T.StructField("cotacao", T.DecimalType(10, 4)),
        T.StructField("parcela_texto", T.StringType()),
        T.StructField("num_parcela", T.ShortType()),
        T.StructField("total_parcelas", T.ShortType()),
        T.StructField("arquivo_origem", T.StringType()),
        T.StructField("data_carga", T.TimestampNTZType()),
        T.StructField("ano", T.ShortType()),
    ]
)

# Statement lines that yield no fact, kept with the reason for review.
QUARANTINE = T.StructType(
    list(STATEMENT_LINE.fields) + [T.StructField("motivo", T.StringType())]
)

# Which run claimed which statement file (the run id is the partition column).
FILE_CLAIMS = T.StructType([T.StructField("arquivo", T.StringType())])

# One run's facts added up per purchase month; the runs' rows add up to the current totals.
MONTHLY_TOTALS = T.StructType(
    [
        T.StructField("ano_mes", T.StringType()),
        T.StructField("linhas", T.LongType()),
        T.StructField("total_compras_brl", T.DecimalType(22, 2)),
        T.StructField("total_estornos_brl", T.DecimalType(22, 2)),
        T.StructField("maior_compra_brl", T.DecimalType(12, 2)),
    ]
)

WAREHOUSE_TABLES = {
    "dim_data": DIM_DATE,
    "dim_titular": DIM_HOLDER,
    "dim_categoria": DIM_CATEGORY,
    "dim_estabelecimento": DIM_MERCHANT,
    "fato_transacao": FACT,
    "meta_carga": LOAD_LOG,
}

# Default labels for a missing category and a missing merchant.
NO_CATEGORY = "Não Categorizado"
NO_MERCHANT = "Não Informado"

# Load run status values.
STATUS_OK = "SUCESSO"
STATUS_PARTIAL = "PARCIAL"
STATUS_ERROR = "ERRO"
PUBLISHED_STATUSES = (STATUS_OK, STATUS_PARTIAL)

# Name written in the load log for a run over every landed file.
FULL_RUN_NAME = "ETL_FULL"

# Reasons a statement line yields no fact.
REASON_BAD_DATE = "data_invalida"
REASON_BAD_AMOUNT = "valor_invalido"
REASON_NO_HOLDER = "titular_ausente"

# Declared maximum lengths of the warehouse's text columns, in characters.
MAX_LENGTHS = {
    "nome_titular": 100,
    "nome_categoria": 150,
    "nome_estabelecimento": 255,
    "parcela_texto": 10,
    "arquivo_origem": 50,
}
