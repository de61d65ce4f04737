"""A lake of files taken over into a star, with made-up registry rows and damaged files."""

import json

import pytest

from aerolith.plans import weather_jobs
from aerolith.schemas import MEASURES
from aerolith.sources import lake

HEADER = "location_id,latitude,longitude,city,district,state,country,timezone,note\n"


def document(times, **measures):
    return json.dumps({"hourly": {"time": times} | {m: measures.get(m, [None] * len(times)) for m in MEASURES}})


@pytest.fixture
def files(tmp_path):
    def write(site, year, name, text, above=""):
        folder = tmp_path / "docs" / above / f"location_id={site}" / f"year={year}"
        folder.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text, encoding="utf-8")

    registry = tmp_path / "sites.csv"
    registry.write_text(
        HEADER + '7,12.5,77.25,"Old ""Fort"", East",d,s,India,Asia/Kolkata,x\n'
        '-8,1,2,"पुणे\n शहर",d,s,India,Asia/Kolkata,\n9,1,2,c,d,s,India,Asia/Kolkata,\n', encoding="utf-8",
    )
    meta = json.dumps({"location_id": 7, "city": "old name", "record_count": 2})
    write(7, 2021, "weather_raw.json", document(["2021-01-01T00:00", "2021-01-01T01:00"], temperature_2m=["1.5", 2], weather_code=["3.9", "x"]))
    write(7, 2022, "weather_raw.json", document(["2021-01-01T01:00", "2022-01-01T00:00"], temperature_2m=["9", "10"]), above="a/b")
    write(-8, 2021, "weather_raw.json", document(["2021-05-01T00:00"]))
    write(9, 2021, "weather_raw.json", '{"hourly": {"time": ["2021-')
    write(9, 2022, "weather_raw.json", document(["2022-01-01T00:00"]))
    write(9, 2023, "weather_raw.json", document([]))
    write(99, 2021, "weather_raw.json", document(["2021-05-01T00:00"]))
    for site, year in ((7, 2021), (7, 2022), (-8, 2021), (9, 2021), (9, 2023), (99, 2021)):
        write(site, year, "metadata.json", meta)
    (tmp_path / "docs" / "weather_raw.json").write_text("{}")
    return tmp_path


def test_import_keeps_text_and_skips_damaged_files(spark, files):
    rows = weather_jobs.import_lake(spark, str(files / "sites.csv"), str(files / "docs"), str(files / "star")).collect()
    got = sorted((r.location_id, str(r.timestamp), r.city, r.temperature_2m, r.weather_code) for r in rows)
    fort = 'Old "Fort", East'
    assert [g[:2] + g[3:] for g in got] == [
        (-8, "2021-05-01 00:00:00", None, None), (7, "2021-01-01 00:00:00", 1.5, 3),
        (7, "2021-01-01 01:00:00", 2.0, None), (7, "2022-01-01 00:00:00", 10.0, None),
    ]
    assert {g[2] for g in got[1:]} == {fort} and " " in got[0][2] and "\n" not in got[0][2]
    rejects = spark.read.parquet(str(files / "star" / "import_rejects")).collect()
    assert sorted((str(r.location_id), r.year, r.reason) for r in rejects) == [
        ("9", 2021, "unreadable"), ("9", 2022, "no_manifest"), ("9", 2023, "no_time"), ("None", None, "no_key")
    ]


def test_invalid_registry_stops_the_import_before_any_write(spark, files):
    (files / "sites.csv").write_text(HEADER + "7,12.5,77.25,,d,s,India,Asia/Kolkata,\n")
    with pytest.raises(ValueError):
        weather_jobs.import_lake(spark, str(files / "sites.csv"), str(files / "docs"), str(files / "star"))
    assert not (files / "star").exists()
    assert lake.read_registry(spark, str(files / "sites.csv")).first().city is None
