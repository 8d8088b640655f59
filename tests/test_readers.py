"""Live-source readers exercised on local folders."""

import datetime as dt
import json
import os
import tempfile
import urllib.parse

import pytest

from lakeline.sources.readers import open_source, read_objects
from lakeline.sources.rest_scan import fetch_pages


def made_up_server(pages, asked):
    """Answers requests from ``pages`` ({endpoint: {page: (status, body)}}) and notes each in the folder ``asked``."""
    def fetch(url, headers, timeout):
        parsed = urllib.parse.urlparse(url)
        page, endpoint = int(urllib.parse.parse_qs(parsed.query)["page"][0]), parsed.path.strip("/")
        tempfile.mkstemp(prefix=f"{endpoint}-{page}-", dir=asked)
        return pages[endpoint].get(page, (404, ""))
    return fetch


def test_rest_pages_fetched_and_unwrapped(spark, tmp_path):
    pages = {1: {"data": [{"id": 1}, {"id": 2}]}, 2: [{"id": 3}], 3: {"data": []}, 4: [{"id": 99}]}
    fetch = made_up_server({"orders": {n: (200, json.dumps(body)) for n, body in pages.items()}}, str(tmp_path))
    cfg = {"base_url": "http://shop", "endpoint": "orders", "max_pages": 6, "page_size": 2}
    recs = open_source(spark, "api", "rest_api", cfg, fetch=fetch)
    assert sorted(json.loads(r.data)["id"] for r in recs.collect()) == [1, 2, 3]


@pytest.mark.parametrize("full,most", [(0, 10), (1, 10), (37, 1000), (64, 1000), (20, 20), (50, 20), (3, 0)])
def test_few_requests_go_past_the_last_page(spark, tmp_path, full, most):
    fetch = made_up_server({"e": {n: (200, "[1]" if n <= full else "[]") for n in range(1, 1001)}}, str(tmp_path))
    sources = spark.createDataFrame([("a", json.dumps({"base_url": "http://h/e", "max_pages": most}), None)], "source_id string, config string, since timestamp_ntz")
    got = fetch_pages(sources, dt.datetime(2024, 5, 1), fetch, tasks=4)
    assert got.where("body = '[1]'").count() == min(full, most)
    asked = [int(name.split("-")[1]) for name in os.listdir(tmp_path)]
    assert len(asked) == len(set(asked)) and max(asked, default=0) <= most  # nothing is asked twice
    assert len([n for n in asked if n > full]) <= 1 + full.bit_length()


def test_failed_fetch_raises(spark, tmp_path):
    fetch = made_up_server({"e": {1: (200, "[1]"), 2: (200, "[2]"), 3: (503, "busy")}}, str(tmp_path))
    with pytest.raises(ValueError, match="page 3 answered with status 503"):
        open_source(spark, "api", "rest_api", {"base_url": "http://h/e"}, fetch=fetch)
    with pytest.raises(ValueError, match="status None"):
        open_source(spark, "api", "rest_api", {"endpoint": "no address"}, fetch=fetch)


def test_object_reader_on_a_folder(spark):
    root = tempfile.mkdtemp(prefix="objects-")
    os.makedirs(os.path.join(root, "raw", "2024"))
    with open(os.path.join(root, "raw", "2024", "a.json"), "w") as fh:
        fh.write('[{"id": 1}, {"id": 2}]')
    with open(os.path.join(root, "raw", "2024", "b.json.gz"), "w") as fh:
        fh.write("not read")
    with open(os.path.join(root, "raw", "c.json"), "w") as fh:
        fh.write('{"id": 3}')
    cfg = {"bucket": f"file://{root}", "prefix": "raw/", "format": "json"}
    objs = read_objects(spark, cfg)
    assert sorted(os.path.basename(r.path) for r in objs.collect()) == ["a.json", "c.json"]
    recs = open_source(spark, "files", "s3", cfg)
    assert sorted(json.loads(r.data)["id"] for r in recs.collect()) == [1, 2, 3]


def test_unknown_source_type_raises(spark):
    with pytest.raises(ValueError):
        open_source(spark, "x", "ftp", {})


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from lakeline.__main__ import jobs, main
    names = jobs()
    assert "fct_daily_aggregates" in names and "load_gold" not in names
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["source_error_rate", sf001, "--out", os.path.join(out, "rates")]) == 0
    assert spark.read.parquet(os.path.join(out, "rates")).count() > 0
