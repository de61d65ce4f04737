"""The closed ingestion loop of the weather archive: plan, request, check, land.

A warehouse folder holds the landed documents (``documents``) and their manifests
(``manifests``), both by site and year, and the responses that were refused. Each cycle plans
from what is stored, so that a landed hour is never requested again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.plans import weather
from aerolith.session import materialize
from aerolith.sources import fetch
from aerolith.sources.lake import DOCUMENT
from aerolith.sources.tables import overwrite_partitions

PARTITION = ["location_id", "year"]


def judge(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests with their response: hourly, received_hours (distinct times) and outcome.

    A whole year must be complete, an increment may be short. Requests without an answer keep
    the outcome of the fetch, ``failed`` or ``aborted``.
    """
    hourly = F.from_json("body", DOCUMENT)["hourly"]
    answered = requests.join(responses.select("request_id", "outcome", "body"), "request_id").withColumn("hourly", hourly)
    received = F.when(F.col("outcome") == "ok", F.size(F.array_distinct(F.array_compact("hourly.time"))))
    hours = (F.datediff("end_date", "start_date") + 1) * 24
    n = F.col("received_hours")
    outcome = (
        F.when(F.col("outcome") != "ok", F.col("outcome")).when(n == 0, "empty")
        .when((F.col("action") == "full") & (n != hours), "incomplete").otherwise("landed")
    )
    return answered.withColumn("received_hours", F.coalesce(received, F.lit(0)).cast("long")).withColumn("outcome", outcome)


def land(judged: DataFrame, sites: DataFrame, warehouse: str) -> None:
    """Stores accepted responses as documents and describes their partitions; quarantines the others.

    A whole year replaces its partition, an increment joins it. Other partitions stay untouched,
    and landing the same responses again changes nothing.
    """
    spark = judged.sparkSession
    refused = judged.where("outcome in ('empty', 'incomplete')")
    refused.select("request_id", *PARTITION, "action", "outcome", "body", F.current_timestamp().alias("refused_at")).write.mode(
        "append"
    ).parquet(f"{warehouse}/refused_responses")
    landed = judged.where("outcome = 'landed'")
    stored = spark.read.parquet(f"{warehouse}/documents")
    kind = F.when(F.col("action") == "full", "backfill").otherwise("increment")
    fresh = landed.select(*PARTITION, kind.alias("fetch_kind"), F.current_timestamp().alias("fetched_at"), "hourly")
    extended = landed.where("action = 'increment'").select(*PARTITION)
    documents = materialize(fresh.unionByName(stored.join(extended, PARTITION, "left_semi").select(*fresh.columns)), "landing")
    if documents.isEmpty():
        return
    known = spark.read.parquet(f"{warehouse}/manifests")
    manifests = weather.appended_manifests(weather.append_partitions(documents), documents, known, sites)
    described = materialize(manifests.select(*known.columns), "landing-manifests")
    overwrite_partitions(documents, f"{warehouse}/documents", PARTITION)
    overwrite_partitions(described, f"{warehouse}/manifests", PARTITION)


def fetch_cycle(
    sites: DataFrame, warehouse: str, transport: fetch.Transport, url: str, as_of: date = weather.DEFAULT_AS_OF, pause: float = 15.0, **options
) -> DataFrame:
    """One cycle over the stored state; returns a row per request and what its partition holds afterwards.

    ``options`` go to ``fetch_until_limit``: three attempts a request are the default, and a daily
    limit ends all requests. Refused and unanswered requests are planned again by the next cycle.
    """
    spark = sites.sparkSession

    def stored(table: str) -> DataFrame:
        return spark.read.parquet(f"{warehouse}/{table}")

    plan = materialize(weather.backfill_plan(sites, stored("documents"), stored("manifests"), as_of), "fetch-plan")
    requests = fetch.archive_requests(plan, sites, url)
    judged = materialize(judge(requests, fetch.fetch_until_limit(requests, transport, pause=pause, **options)), "judged-responses")
    land(judged, sites, warehouse)
    requested = stored("documents").join(plan.select(*PARTITION), PARTITION, "left_semi")
    held = weather.append_partitions(requested).select(*PARTITION, "record_count", "first_time", "last_time")
    return judged.join(held, PARTITION, "left").select(
        *PARTITION, "action", "start_date", "end_date", "received_hours", "outcome",
        F.coalesce("record_count", F.lit(0)).cast("long").alias("record_count"), "first_time", "last_time",
    )
