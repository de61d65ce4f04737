"""Fetching from the archive and air-quality services as a Spark job.

Requests are rows; a ``mapInPandas`` task sends each one through a caller-supplied
transport ``transport(url, params) -> (status, body)`` with retries. The partition count
bounds how many requests run at once. Responses are returned as rows and should be
written before they are used: Spark may re-run a task, so requests must be safe to repeat.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.schemas import MEASURES
from aerolith.session import materialize

Transport = Callable[[str, dict], tuple[int, str]]

RESPONSE_SCHEMA = "request_id string, url string, params string, status int, attempts int, outcome string, body string"

# Waits before the second and third attempts, in seconds.
DEFAULT_WAITS = (60.0, 120.0)


def is_daily_limit(status: int, body: str | None) -> bool:
    """A 429 whose reason mentions the daily limit: retrying today is pointless."""
    text = (body or "").lower()
    return status == 429 and "daily" in text and "limit" in text


def send(
    batches: Iterator[pd.DataFrame], transport: Transport, attempts: int, waits: Sequence[float], sleep: Callable[[float], None], pause: float
) -> Iterator[pd.DataFrame]:
    """Each request's response as soon as it is there, so that a task holds one body at a time."""
    aborted, first = False, True
    for pdf in batches:
        for rid, url, params in zip(pdf["request_id"], pdf["url"], pdf["params"]):
            status, body, outcome, tries = None, None, "aborted", 0
            if not aborted:
                if pause and not first:
                    sleep(pause)
                outcome, first = "failed", False
                for tries in range(1, attempts + 1):
                    try:
                        status, body = transport(url, json.loads(params))
                    except Exception as err:  # transport errors count as failed attempts
                        status, body = None, str(err)
                    if status == 200:
                        outcome = "ok"
                        break
                    if is_daily_limit(status, body):
                        outcome, aborted = "aborted", True
                        break
                    if tries < attempts:
                        sleep(waits[min(tries - 1, len(waits) - 1)])
            row = (rid, url, params, status, tries, outcome, body)
            yield pd.DataFrame([row], columns=["request_id", "url", "params", "status", "attempts", "outcome", "body"])


def fetch(
    requests: DataFrame,
    transport: Transport,
    attempts: int = 3,
    waits: Sequence[float] = DEFAULT_WAITS,
    sleep: Callable[[float], None] = time.sleep,
    concurrency: int = 2,
    store: bool = True,
    pause: float = 0.0,
) -> DataFrame:
    """Send every request (``request_id``, ``url``, ``params`` as JSON text).

    ``outcome`` is 'ok', 'failed' (attempts exhausted) or 'aborted' (daily limit reached;
    later requests of the task are not sent). With ``store`` (the default) the responses
    are written under the checkpoint folder and read back, so later use of the result
    never sends a request again. Each task waits ``pause`` seconds between its requests.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return send(batches, transport, attempts, waits, sleep, pause)

    responses = requests.select("request_id", "url", "params").repartition(concurrency).mapInPandas(run, RESPONSE_SCHEMA)
    return materialize(responses, "fetch-responses") if store else responses


def fetch_until_limit(requests: DataFrame, transport: Transport, wave: int = 50, **options) -> DataFrame:
    """Like ``fetch``, but a daily limit stops the whole job: requests go out in waves, and none
    follows a wave that met the limit. Requests never sent are 'aborted' after 0 attempts.

    The first wave has ``wave`` requests and each later one about twice as many as the one before,
    so that many requests need few jobs. Within a wave each task stops at the limit by itself.
    """
    before = F.row_number().over(Window.orderBy("request_id")) - 1
    numbered = materialize(
        requests.select("request_id", "url", "params").withColumn("wave", F.floor(F.log2(before / wave + 1))), "fetch-requests"
    )
    answers, last = [], numbered.agg(F.max("wave")).first()[0]
    for number in range(0 if last is None else last + 1):
        answers.append(fetch(numbered.where(F.col("wave") == number), transport, **options))
        if not answers[-1].where("outcome = 'aborted'").isEmpty():
            break
    unsent = numbered.where(F.col("wave") >= len(answers)).select(
        "request_id", "url", "params", F.lit(None).cast("int").alias("status"), F.lit(0).alias("attempts"),
        F.lit("aborted").alias("outcome"), F.lit(None).cast("string").alias("body"),
    )
    for answer in answers:
        unsent = unsent.unionByName(answer)
    return unsent


def archive_requests(plan: DataFrame, sites: DataFrame, url: str) -> DataFrame:
    """One archive request per planned (site, year) range, for the 13 hourly measures."""
    site = sites.select("location_id", "latitude", "longitude", "timezone").dropDuplicates(["location_id"])
    params = F.to_json(
        F.struct(
            F.col("latitude"),
            F.col("longitude"),
            F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
            F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
            F.lit(",".join(MEASURES)).alias("hourly"),
            F.col("timezone"),
        )
    )
    return plan.join(site, "location_id", "left").select(
        F.concat_ws(":", "location_id", "year", "action").alias("request_id"),
        "location_id",
        "year",
        "action",
        "start_date",
        "end_date",
        F.lit(url).alias("url"),
        params.alias("params"),
    )


def check_range_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Accept a response with a non-empty series; a 'full' year must have every hour."""
    hourly = F.get_json_object("body", "$.hourly.time")
    n = F.json_array_length(hourly)
    expected = (F.datediff("end_date", "start_date") + 1) * 24
    joined = requests.join(responses.drop("url", "params"), "request_id")
    reason = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(n.isNull() | (n == 0), F.lit("empty_series"))
        .when((F.col("action") == "full") & (n != expected), F.lit("wrong_length"))
    )
    return joined.select(
        "request_id", "location_id", "year", "action", "start_date", "end_date", "status", "attempts",
        n.alias("positions"), reason.alias("rejected"), "body",
    )


def poll_request(stations: DataFrame, url: str) -> DataFrame:
    """One request carrying every station's coordinates in station order."""
    ordered = stations.groupBy().agg(F.sort_array(F.collect_list(F.struct("station_no", "latitude", "longitude"))).alias("s"))
    params = F.to_json(
        F.struct(
            F.array_join(F.transform("s", lambda x: x["latitude"].cast("string")), ",").alias("latitude"),
            F.array_join(F.transform("s", lambda x: x["longitude"].cast("string")), ",").alias("longitude"),
            F.lit("us_aqi,pm2_5,pm10,carbon_monoxide,nitrogen_dioxide,sulphur_dioxide,ozone").alias("current"),
        )
    )
    return ordered.select(F.lit("poll").alias("request_id"), F.lit(url).alias("url"), params.alias("params"))
