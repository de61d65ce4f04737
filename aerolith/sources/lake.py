"""A lake of plain files: a site registry as CSV, and one JSON document a file in a folder tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolith.schemas import MEASURES, REGISTRY_COLUMNS
from aerolith.session import ensure_utc

REGISTRY_TYPES = {"location_id": "long", "latitude": "double", "longitude": "double"}
#: Numbers are kept as their text, as the archive service sends them.
DOCUMENT = T.StructType().add(
    "hourly", T.StructType([T.StructField(c, T.ArrayType(T.StringType())) for c in ["time", *MEASURES]])
)
MANIFEST = T.StructType([T.StructField(c, T.StringType()) for c in REGISTRY_COLUMNS if c not in REGISTRY_TYPES]).add(
    "latitude", "double"
).add("longitude", "double").add("start_date", "string").add("end_date", "string").add("record_count", "long")


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The site registry from a CSV file with a header, in any order of columns.

    Quoted cells may hold commas, quotes (doubled) and line breaks. An empty cell is NULL, as
    is a number that cannot be read. Other columns are left out; missing ones stay missing, for
    the registry check to report.
    """
    cells = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', encoding="UTF-8")
    return cells.select(*[
        F.expr(f"try_cast(nullif({c}, '') as {REGISTRY_TYPES.get(c, 'string')})").alias(c) for c in REGISTRY_COLUMNS if c in cells.columns
    ])


def read_documents(spark: SparkSession, path: str, name: str, schema: T.StructType) -> DataFrame:
    """Every file called ``name`` below ``path``, at any depth: file, location_id, year, reason and the schema's columns.

    Site and year come from folders called ``location_id=N/year=Y``. ``reason`` is ``no_key`` for
    a file outside such folders, ``unreadable`` if it holds no JSON object of this schema, else
    NULL; no file stops the others.
    """
    ensure_utc(spark)
    corrupt = "unread_text"
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name).text(path, wholetext=True)
    parsed = F.from_json("value", T.StructType([*schema, T.StructField(corrupt, T.StringType())]), {"columnNameOfCorruptRecord": corrupt})
    keys = {c: F.expr(f"try_cast(regexp_extract(file, '/location_id=(-?[0-9]+)/year=([0-9]+)/', {k}) as {t})")
            for k, c, t in ((1, "location_id", "long"), (2, "year", "int"))}
    found = files.select(F.col("_metadata.file_path").alias("file"), parsed.alias("document")).withColumns(keys)
    unreadable = F.col("document").isNull() | F.col(f"document.{corrupt}").isNotNull()
    reason = F.when(F.col("location_id").isNull() | F.col("year").isNull(), "no_key").when(unreadable, "unreadable")
    return found.select("file", *keys, reason.alias("reason"), *[F.col(f"document.{c}").alias(c) for c in schema.fieldNames()])
