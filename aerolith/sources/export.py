"""Copy a merged fact table into an external relational database through JDBC, in pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_PAGE = 5000


def export_facts(
    facts: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    page_rows: int = DEFAULT_PAGE,
    writers: int = 8,
    mode: str = "overwrite",
) -> None:
    """Write ``facts`` to ``table``; each writer inserts ``page_rows`` rows per batch.

    ``writers`` bounds concurrent connections. With ``mode='overwrite'`` and
    ``truncate=true`` the table definition (keys, indexes) is kept and only rows replaced.
    """
    (
        facts.repartition(writers)
        .write.mode(mode)
        .option("batchsize", page_rows)
        .option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )
