"""Declared schemas of the eight raw tables, as the bank's loading jobs deliver them.

Raw tables are always read with these schemas, never inferred, so a changed upstream
type fails the load instead of silently changing every downstream result.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS = {
    "district": _schema(
        ("A1", T.LongType()), ("A2", T.StringType()), ("A3", T.StringType()),
        ("A4", T.LongType()), ("A5", T.LongType()), ("A6", T.LongType()),
        ("A7", T.LongType()), ("A8", T.LongType()), ("A9", T.LongType()),
        ("A10", T.DoubleType()), ("A11", T.LongType()), ("A12", T.StringType()),
        ("A13", T.DoubleType()), ("A14", T.LongType()), ("A15", T.StringType()),
        ("A16", T.LongType()),
    ),
    "bank_account": _schema(
        ("account_id", T.LongType()), ("district_id", T.LongType()),
        ("frequency", T.StringType()), ("date", T.LongType()),
    ),
    "client": _schema(
        ("client_id", T.LongType()), ("birth_number", T.LongType()),
        ("district_id", T.LongType()),
    ),
    "disp": _schema(
        ("disp_id", T.LongType()), ("client_id", T.LongType()),
        ("account_id", T.LongType()), ("type", T.StringType()),
    ),
    "trans": _schema(
        ("trans_id", T.LongType()), ("account_id", T.LongType()), ("date", T.LongType()),
        ("type", T.StringType()), ("operation", T.StringType()), ("amount", MONEY),
        ("balance", MONEY), ("k_symbol", T.StringType()), ("bank", T.StringType()),
        ("account", T.LongType()), ("ingested_at", T.TimestampNTZType()),
    ),
    "loan": _schema(
        ("loan_id", T.LongType()), ("account_id", T.LongType()), ("date", T.LongType()),
        ("amount", MONEY), ("duration", T.LongType()), ("payments", MONEY),
        ("status", T.StringType()),
    ),
    "card": _schema(
        ("card_id", T.LongType()), ("disp_id", T.LongType()), ("type", T.StringType()),
        ("issued", T.StringType()),
    ),
    "standing_order": _schema(
        ("order_id", T.LongType()), ("account_id", T.LongType()), ("bank_to", T.StringType()),
        ("account_to", T.LongType()), ("amount", MONEY), ("k_symbol", T.StringType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)
MODEL_TABLES = ("district", "bank_account", "disp", "client", "trans")
