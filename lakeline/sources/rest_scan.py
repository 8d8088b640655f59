"""Fetching the pages of REST sources on executors.

How many pages a source has is unknown. One task for each source asks pages 1, 2, 4, 8 and so on until
one holds no records, and then halves the gap to find where they end, so that few requests go past the
end. The pages between are dealt over many tasks. Every page is asked once, and what was answered is
written to the checkpoint folder before it is used.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.session import checkpoint_root
from lakeline.sources.rest import DEFAULT_DATA_KEY, DEFAULT_MAX_PAGES

# Takes (address, headers, seconds to wait); returns (status, body), with status None where no answer came.
Fetch = Callable[[str, dict, float], tuple[int | None, str]]
ANSWER = "source_id string, request_url string, page int, status int, body string"


def page_url(config: dict, page: int, cursor: str | None) -> str:
    """Request URL of one page: base, endpoint, parameters, page, limit and cursor."""
    base = config["base_url"].rstrip("/")
    endpoint = config.get("endpoint", "").lstrip("/")
    params = dict(config.get("params", {}))
    params.update({"page": page, "limit": int(config.get("page_size", 100))})
    if cursor:
        params[config.get("watermark_field", "updated_since")] = cursor
    url = f"{base}/{endpoint}" if endpoint else base
    return f"{url}?{urllib.parse.urlencode(params)}"


def fetch_http(url: str, headers: dict, timeout: float) -> tuple[int | None, str]:
    """GET ``url``; returns (status, body), also for HTTP errors, and (None, reason) where no answer came."""
    request = urllib.request.Request(url, headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except OSError as err:
        return None, str(err)


def has_records(status: int | None, body: str, data_key: str) -> bool:
    try:
        held = json.loads(body) if status == 200 else None
    except ValueError:
        return False
    return bool(held.get(data_key) if isinstance(held, dict) else held)


def find_end(is_full: Callable[[int], bool], most: int) -> int:
    """A page from 1 on that isn't full while the one before it is, or ``most + 1``."""
    full, page = 0, 1
    while page <= most and is_full(page):
        full, page = page, 2 * page
    end = min(page, most + 1)
    while end - full > 1:
        middle = (full + end) // 2
        full, end = (middle, end) if is_full(middle) else (full, middle)
    return end


def fetch_pages(sources: DataFrame, at: dt.datetime, fetch: Fetch = fetch_http, timeout: float = 30, tasks: int = 64) -> DataFrame:
    """All pages of each REST source up to the first one without records, as one fetch run at ``at``.

    ``sources`` has ``source_id``, ``config`` (JSON) and ``since`` (the cursor sent along, or null). A page that
    fails ends the search and comes back with its status, null where no answer came or the configuration
    can't be used, so that ``lakeline.sources.rest`` fails the run. ``tasks`` bounds the requests at one time.
    """
    def ask(source: dict, page: int) -> dict:
        try:
            config = json.loads(source["config"])
            url = page_url(config, page, source["since"].isoformat() if source["since"] else None)
        except (KeyError, TypeError, ValueError, AttributeError) as err:
            url, (status, body) = None, (None, f"unusable configuration: {err!r}")
        else:
            status, body = fetch(url, dict(config.get("headers", {})), timeout)
        return {"source_id": source["source_id"], "request_url": url, "page": page, "status": status, "body": body}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (row for batch in batches for row in batch.to_pylist()):
            answers: list[dict] = []

            def is_full(page: int) -> bool:
                answers.append(ask(source, page))
                return has_records(answers[-1]["status"], answers[-1]["body"], source["data_key"])

            end = find_end(is_full, source["max_pages"])
            yield from pa.Table.from_pylist([{**answer, "end": end} for answer in answers], pa.schema([*answered, ("end", pa.int32())])).to_batches()

    def ask_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (row for batch in batches for row in batch.to_pylist()):
            yield from pa.Table.from_pylist([ask(source, source["page"])], answered).to_batches()

    checkpoint_root(sources.sparkSession)
    answered = pa.schema([("source_id", pa.string()), ("request_url", pa.string()), ("page", pa.int32()), ("status", pa.int32()), ("body", pa.string())])
    asked = sources.select(
        "source_id", "config", "since", F.coalesce(F.get_json_object("config", "$.data_key"), F.lit(DEFAULT_DATA_KEY)).alias("data_key"),
        F.coalesce(F.get_json_object("config", "$.max_pages").cast("int"), F.lit(DEFAULT_MAX_PAGES)).alias("max_pages"))
    found = asked.repartition(tasks, "source_id").mapInArrow(search, f"{ANSWER}, end int").checkpoint()
    between = (found.groupBy("source_id").agg(F.max("end").alias("end")).where("end > 1")
               .select("source_id", F.explode(F.sequence(F.lit(1), F.col("end") - 1)).alias("page"))
               .join(found.select("source_id", "page"), ["source_id", "page"], "left_anti").join(asked, "source_id"))
    others = between.repartition(tasks, "source_id", "page").mapInArrow(ask_each, ANSWER).checkpoint()
    return found.drop("end").unionByName(others).withColumn("fetched_at", F.lit(at).cast("timestamp_ntz"))
