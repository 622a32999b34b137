"""The monthly run's input tables and their declared schemas.

Tables are read from Parquet under a directory (``<dir>/<name>.parquet``).
Reading validates the columns against the declared schema, so a renamed or
retyped column fails the job at once instead of producing wrong numbers, and
projects the declared columns in their declared order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D, DT, TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
)
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "scan_events": _schema(
        ("sendungs_code", S), ("gewicht", D), ("auftraggeber_ekp", S), ("ereignis_datum", DT),
        ("verf", S), ("teiln", S), ("erfasst_ts", TS),
    ),
    "announcements": _schema(
        ("shipment_code", S), ("ekp_no", S), ("load_dtm", TS), ("verf", S), ("teiln", S),
    ),
    "cost_facts": _schema(
        ("abr", S), ("monat", I), ("produkt_id", L), ("prozessebene_id", L), ("prozessstufe_id", L),
        ("pmenge", D), ("fix_kosten", MONEY), ("var_kosten", MONEY),
    ),
    "cost_drivers": _schema(("produkt", S), ("abr", S), ("monat", I), ("absatz", D), ("volumen", D)),
    "monthly_volume": _schema(
        ("auftraggeber_ekp", S), ("auftraggeber_verfahren", S), ("auftraggeber_teilnahme", S),
        ("jahr", I), ("monat", I), ("vol_ber", D), ("num_sendung", L),
    ),
    "customer_since": _schema(("abrnr", S), ("ekpnr", S), ("kunden_seit", I)),
    "excluded_accounts": _schema(("liste", S), ("abrnr", S), ("ekpnr", S)),
    "framework_contracts": _schema(
        ("rv_nr", S), ("ab_nr", S), ("rv_name", S), ("rv_begin", I), ("rv_ende", I),
    ),
    "contracts": _schema(
        ("abrnr", S), ("ekpnr", S), ("kalknr", S), ("rv_ekp", S), ("rahmenvertrag", S), ("pl", S),
    ),
    "price_conditions": _schema(
        ("abrnr", S), ("auftr_geb", S), ("verf", S), ("teiln", S), ("pl", S), ("material", S),
        ("rv_nr", S), ("lcode", S), ("pkz", S), ("kart", S), ("waehrg", S),
        ("gueltig_ab_l", DT), ("gueltig_bis_l", DT), ("gueltig_ab_r", DT), ("gueltig_bis_r", DT),
    ),
    "customer_groups": _schema(
        ("ag_ekp", S), ("ag_name", S), ("mac_code", S), ("mac_name", S), ("konzern_code", S),
        ("konzern_name", S), ("kam_team", S),
    ),
    "partner_history": _schema(
        ("ekpnr", S), ("vbeln", S), ("posnr", I), ("gueltig_von", DT), ("gueltig_bis", DT),
        ("partner_rolle", S), ("partner_ekp", S), ("geaendert_von", S),
    ),
}

INPUT_TABLES = tuple(SCHEMAS)


class SchemaMismatch(ValueError):
    """An input does not carry the declared columns and types."""


def validate(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and project it.

    Missing columns and type mismatches raise :class:`SchemaMismatch`; extra
    columns are dropped.  Integral widening (int read where bigint is
    declared) is cast, everything else must match exactly.
    """
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        got = actual.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType and not (
            isinstance(got, T.IntegralType) and isinstance(field.dataType, T.IntegralType)
        ):
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, got {got.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy, validated access to the input tables of one directory.

    Every read checks the table against its declared schema and casts it.  The
    schema found in the files is kept as long as this object, so a table that a
    job reads several times is inspected once.  A run of several jobs hands its
    own object to them in place of the directory.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | Tables):
        self.spark = spark
        shared = isinstance(tables_dir, Tables)
        self.tables_dir: str = tables_dir.tables_dir if shared else tables_dir
        self._found: dict[str, T.StructType] = tables_dir._found if shared else {}

    def read(self, name: str) -> DataFrame:
        path = table_path(self.tables_dir, name)
        reader = self.spark.read.schema(self._found[name]) if name in self._found else self.spark.read
        table = reader.parquet(path)
        self._found[name] = table.schema
        return validate(table, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)
