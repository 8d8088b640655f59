"""Validation, source readers, dead letters and rerun safety."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeline.functions import payload
from lakeline.operators import ingest as ops
from lakeline.operators.validation import SchemaError, SchemaRegistry
from lakeline.plans import ingestion
from lakeline.sources import files, rest
from lakeline.sources.kafka import decode_messages
from lakeline.sources.registry import current_sources, merge_registrations, resolve_readers

SCHEMA = {"type": "object", "required": ["id"],
          "properties": {"id": {"type": "integer"}, "amount": {"type": "number", "minimum": 0}}}


def keys_of(spark, payloads, schema=SCHEMA):
    reg = SchemaRegistry({"s": schema})
    df = spark.createDataFrame([(p,) for p in payloads], "data string")
    out = reg.with_failing_keys(df, "data", F.lit("s"))
    return {r.data: r.failed_keys for r in out.collect()}


def test_validation_cases(spark):
    # Payloads made up for the test, including deliberately broken JSON.
    got = keys_of(spark, ['{"id": 1, "amount": 0}', '{"id": 1.0, "extra": true}', '{"amount": 1}',
                          '{"id": null}', '{"id": "5"}', '{"id": 2, "amount": -1}', '{"id":',
                          '[1, 2]', '{"id": 1} trailing', '{"id": 1.5}', '{"id": 1e3}',
                          '\n\t{"id": 7}\r\n'])
    assert got['{"id": 1, "amount": 0}'] == []
    assert got['{"id": 1.0, "extra": true}'] == []
    assert got['{"amount": 1}'] == ["id"]
    assert got['{"id": null}'] == ["id"]
    assert got['{"id": "5"}'] == ["id"]
    assert got['{"id": 2, "amount": -1}'] == ["amount"]
    assert got['{"id":'] == ["$"]
    assert got['[1, 2]'] == ["$"]
    assert got['{"id": 1} trailing'] == ["$"]
    assert got['{"id": 1.5}'] == ["id"]
    assert got['{"id": 1e3}'] == []
    assert got['\n\t{"id": 7}\r\n'] == []


def test_more_keywords(spark):
    schema = {"type": "object", "additionalProperties": False,
              "properties": {"code": {"type": "string", "pattern": "^[A-Z]{3}$", "maxLength": 3},
                             "n": {"type": ["integer", "null"], "maximum": 10, "multipleOf": 2},
                             "kind": {"enum": ["x", 1]}}}
    got = keys_of(spark, ['{"code": "ABC", "n": 4, "kind": 1}', '{"code": "abcd", "n": 3, "kind": "y"}',
                          '{"n": null, "other": 1}', '{"n": 12}'], schema)
    assert got['{"code": "ABC", "n": 4, "kind": 1}'] == []
    assert got['{"code": "abcd", "n": 3, "kind": "y"}'] == ["code", "kind", "n"]
    assert got['{"n": null, "other": 1}'] == ["other"]
    assert got['{"n": 12}'] == ["n"]


def test_unsupported_keywords_are_rejected_at_registration():
    with pytest.raises(SchemaError):
        SchemaRegistry({"bad": {"type": "object", "properties": {"x": {"format": "date", "oneOf": []}}}})
    with pytest.raises(SchemaError):
        SchemaRegistry({"bad": {"type": "array"}})


def test_accepted_plus_rejected_is_input(spark, odd):
    out = ingestion.validate_records(spark, odd)
    total = out.count()
    valid = out.where("is_valid").count()
    invalid = out.where("not is_valid").count()
    assert valid + invalid == total == spark.read.parquet(f"{odd}/raw_records.parquet").count()


def test_registrations_merge_is_idempotent(spark):
    rows = [("s1", "kafka", "{}", None, dt.datetime(2024, 1, 1)), ("s1", "kafka", "{}", None, dt.datetime(2024, 1, 1)),
            ("s2", "s3", '{"bucket": "b"}', "event_v1", dt.datetime(2024, 1, 2))]
    schema = "source_id string, source_type string, config string, schema_name string, registered_at timestamp_ntz"
    batch = spark.createDataFrame(rows, schema)
    log1 = merge_registrations(None, batch)
    log2 = merge_registrations(log1, batch)
    assert log2.count() == log1.count() == 3
    newer = spark.createDataFrame([("s2", "rest_api", '{"base_url": "x"}', None, dt.datetime(2024, 2, 1))], schema)
    cur = {r.source_id: r for r in current_sources(merge_registrations(log2, newer)).collect()}
    assert cur["s2"].source_type == "rest_api" and cur["s2"].registrations == 2
    assert cur["s1"].registrations == 2


def test_reader_resolution_is_exact(spark):
    df = spark.createDataFrame([("a", "Kafka", "{}"), ("b", " s3", "{}"), ("c", "s3", '{"format": "csv"}'),
                                ("d", "s3", "{}")], "source_id string, source_type string, config string")
    got = {r.source_id: (r.reader, r.supported, r.format) for r in resolve_readers(df).collect()}
    assert got == {"a": (None, False, None), "b": (None, False, None), "c": ("files", True, "csv"),
                   "d": ("files", True, "json")}


def objects(spark, rows):
    return spark.createDataFrame([(p, c, dt.datetime(2024, 1, 1), len(c)) for p, c in rows],
                                 "path string, content string, modified_at timestamp_ntz, size bigint")


def test_json_scan(spark):
    # Object contents made up for the test; bad.json is deliberately cut short.
    df = objects(spark, [("s3://b/x/a.json", '[{"b": 2, "a": 1.50}, "s", 3]'), ("s3://b/x/o.json", '{"k": [1, 2]}'),
                         ("s3://b/x/bad.json", '{"k": '), ("s3://b/x/e.json", "[]"), ("s3://b/x/l.jsonl", "{}")])
    got = {(r.path.split("/")[-1], r.position): (r.record, r.malformed, r.metadata_key)
           for r in files.json_scan(df).collect()}
    assert got == {("a.json", 0): ('{"b":2,"a":1.5}', False, "x/a.json"), ("a.json", 1): ('"s"', False, "x/a.json"),
                   ("a.json", 2): ("3", False, "x/a.json"), ("o.json", 0): ('{"k":[1,2]}', False, "x/o.json"),
                   ("bad.json", 0): (None, True, "x/bad.json")}


def test_csv_scan(spark):
    # A CSV made up for the test, with quoted commas, an empty field and ragged lines.
    content = ('id,source_name,updated_at,amount,status\n1,"Feed, ""quoted""",2024-01-01,,new\n'
               "\n2, spaced ,2024-01-02,3.5\n3,a,b,c,d,e\n4,x,2024-01-03,1,closed\n")
    got = {r.line_no: r for r in files.csv_scan(objects(spark, [("s3://b/f.csv", content)])).collect()}
    assert sorted(got) == [1, 3, 4, 5]
    assert got[1].source_name == 'Feed, "quoted"' and got[1].amount == "" and not got[1].malformed
    assert got[3].malformed and got[3].raw_line == "2, spaced ,2024-01-02,3.5" and got[3].id is None
    assert got[4].malformed
    assert got[5].status == "closed"


def test_object_matching(spark):
    objs = objects(spark, [("s3://land/raw/a.json", "{}"), ("s3://land/raw/a.json.gz", "x"),
                           ("s3://land/raw/_tmp/b.json", "{}"), ("s3://land/other/c.json", "{}"),
                           ("s3://else/raw/d.json", "{}"), ("s3://land/raw/e.JSON", "{}")])
    src = current_sources(objs.sparkSession.createDataFrame(
        [("f", "s3", '{"bucket": "land", "prefix": "raw/"}', None, dt.datetime(2024, 1, 1))],
        "source_id string, source_type string, config string, schema_name string, registered_at timestamp_ntz"))
    got = sorted(r.path for r in files.object_scan(objs, src).collect())
    assert got == ["s3://land/raw/_tmp/b.json", "s3://land/raw/a.json"]


PAGES = "source_id string, request_url string, page int, status int, body string, fetched_at timestamp_ntz"


def test_rest_unwrap_stop_rule(spark):
    # Page responses made up for the test, including an error page and a throttled page.
    t = dt.datetime(2024, 1, 1, 10)
    rows = [("ok", "u", 1, 200, '{"items": [{"id": 1}, {"id": 2}]}', t), ("ok", "u", 2, 200, '[{"id": 3}]', t),
            ("ok", "u", 3, 200, '{"items": []}', t), ("ok", "u", 4, 500, "oops", t),
            ("bad", "u", 1, 200, "[{\"id\": 1}]", t), ("bad", "u", 2, 429, "[{\"id\": 2}]", t),
            ("bad", "u", 3, 200, "[]", t),
            ("cap", "u", 1, 200, "[1]", t), ("cap", "u", 2, 200, "[2]", t), ("cap", "u", 3, 200, "[3]", t)]
    pages = spark.createDataFrame(rows, PAGES)
    sources = spark.createDataFrame([("ok", "rest_api", '{"data_key": "items"}'),
                                     ("cap", "rest_api", '{"max_pages": 2}'), ("bad", "rest_api", "{}")],
                                    "source_id string, source_type string, config string")
    records, failed = rest.unwrap_pages(pages, sources)
    got = sorted((r.source_id, r.page, r.position, r.record) for r in records.collect())
    assert got == [("cap", 1, 0, "1"), ("cap", 2, 0, "2"), ("ok", 1, 0, '{"id":1}'), ("ok", 1, 1, '{"id":2}'),
                   ("ok", 2, 0, '{"id":3}')]
    assert [(r.source_id, r.status) for r in failed.collect()] == [("bad", 429)]


def test_kafka_decode(spark):
    # Messages made up for the test; one value is deliberately not UTF-8.
    rows = [(None, b'{"a": 1}', "t", 0, 5, dt.datetime(2024, 1, 1)), (None, b"\xff\xfe", "t", 0, 6, dt.datetime(2024, 1, 1)),
            (b"k", b"not json", "t", 1, 0, dt.datetime(2024, 1, 1)), (b"k", None, "t", 1, 1, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp_ntz")
    got = {(r.partition, r.offset): (r.text, r.is_json, r.metadata) for r in decode_messages(df).collect()}
    assert got[(0, 5)] == ('{"a": 1}', True, {"offset": "5", "partition": "0"})
    assert got[(0, 6)][:2] == (None, False)
    assert got[(1, 0)][:2] == ("not json", False)
    assert got[(1, 1)][:2] == (None, False)


def test_watermark_never_moves_back(spark):
    wm = spark.createDataFrame([("a", dt.datetime(2024, 5, 1), "k"), ("z", dt.datetime(2024, 1, 1), "k")],
                               "source_id string, last_processed timestamp_ntz, watermark_key string")
    read = spark.createDataFrame([("a", dt.datetime(2024, 4, 1)), ("b", dt.datetime(2024, 2, 1))],
                                 "source_id string, ingested_at timestamp_ntz")
    got = {r.source_id: (r.last_processed, r.watermark_key) for r in ops.advance_watermarks(read, wm).collect()}
    assert got == {"a": (dt.datetime(2024, 5, 1), "k"), "b": (dt.datetime(2024, 2, 1), "ingested_at"),
                   "z": (dt.datetime(2024, 1, 1), "k")}


def test_unsupported_source_fails_and_keeps_cursor(spark, odd):
    out = {r.source_id: r for r in ingestion.ingest_run(spark, odd).collect()}
    failed = [r for r in out.values() if r.status == "failed"]
    assert failed and all(r.records_read == 0 and r.errors == 0 for r in failed)


def test_dead_letter_read_is_ordered_and_distinct(spark, odd):
    rows = ingestion.dlq_read(spark, odd, limit=50).collect()
    names = [r.filename for r in rows]
    assert names == sorted(names) and len(set(names)) == len(names) == 50


def test_json_validity_of_whole_texts(spark):
    # Texts made up for the test: some hold several documents or something after one.
    texts = ['{"a":1}', '{"a":1}\n{"a":2}', "[1] [2]", "1 2", '{"a":1} x}', '"x"', "null", "", "1,2", "1],[2", '1,"w":2',
             " [1] ", '{"a":1,"a":2}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(payload.parse("t").isNotNull().alias("ok")).collect()]
    assert got == [t in ('{"a":1}', '"x"', "null", " [1] ", '{"a":1,"a":2}') for t in texts]
    records = files.json_scan(objects(spark, [("s3://b/n.json", '[null, "s"]'), ("s3://b/l.json", '{"a":1}\n{"a":2}')])).collect()
    assert sorted((r.path, r.record, r.malformed) for r in records if r.record) == [("s3://b/n.json", '"s"', False), ("s3://b/n.json", "null", False)]
    assert [r.path for r in records if r.malformed] == ["s3://b/l.json"]


def test_csv_files_by_their_own_header(spark):
    # Files made up for the test: columns in another order, fewer columns, and a very long field.
    long = "x, " * 50_000
    rows = files.csv_scan(objects(spark, [("s3://b/a.csv", "status,id\nnew,7\n"), ("s3://b/b.csv", f'id,source_name\n1,"{long}"\n')]),
                          with_record=True).collect()
    a, b = sorted(rows, key=lambda r: r.path)
    assert (a.id, a.status, a.source_name, a.malformed, a.record) == ("7", "new", None, False, '{"status":"new","id":"7"}')
    assert b.source_name == long and not b.malformed


def test_rest_runs_split_at_gaps_and_report_failures(spark):
    t = dt.datetime(2024, 1, 1)
    pages = spark.createDataFrame(
        [("a", "u", 1, 200, '["x", null, {"k": "v"}]', t), ("a", "u", 2, 200, "[]", t), ("a", "u", 3, 500, "", t),
         ("a", "u", 5, 200, '{"data": [1]}', t), ("a", "u", 6, 503, "busy", t), ("b", "u", 1, 200, '{"data": "[1,2]"}', t)],
        "source_id string, request_url string, page int, status int, body string, fetched_at timestamp_ntz")
    none = spark.createDataFrame([], "source_id string, config string")
    records, failed = rest.unwrap_pages(pages, none)
    assert sorted((r.page, r.position, r.record) for r in records.collect()) == [(1, 0, '"x"'), (1, 1, "null"), (1, 2, '{"k":"v"}')]
    assert [(r.source_id, r.first_page, r.failed_page, r.status) for r in failed.collect()] == [("a", 5, 6, 503)]


def test_stream_of_a_folder_where_all_is_rejected(spark, tmp_path):
    from lakeline.plans import streams
    from lakeline.tables import SCHEMAS
    folder = str(tmp_path / "tables")
    rows = [(None, b"[1]", "t", 0, i, dt.datetime(2024, 1, 1)) for i in range(4)]
    spark.createDataFrame(rows, SCHEMAS["kafka_messages"]).repartition(2).write.parquet(f"{folder}/kafka_messages.parquet")
    assert streams.stream_ingest(spark, folder, str(tmp_path / "out")).count() == 0


REGISTRATIONS = "source_id string, source_type string, config string, schema_name string, registered_at timestamp_ntz"
RAW = "data string, source_id string, ingested_at timestamp_ntz, metadata map<string,string>"


def test_recovered_runs_account_for_every_staged_row(spark, sf001):
    runs = ingestion.recover_failed_runs(spark, sf001).collect()
    plain = {(r.run_at, r.source_id): (r.records_read, r.errors) for r in ingestion.scheduled_ingest(spark, sf001).where("status = 'ok'").collect()}
    staged = spark.read.parquet(f"{sf001}/raw_records.parquet").select("source_id", "ingested_at").collect()
    landed = {}
    for r in sorted(runs):
        landed[r.source_id] = landed.get(r.source_id, 0) + r.landed
        assert landed[r.source_id] + r.open_letters == sum(x.source_id == r.source_id and x.ingested_at < r.run_at for x in staged)
        if r.run_at.year < 2027:
            assert (r.landed, r.dead_lettered, r.withdrawn) == (*plain[r.run_at, r.source_id], 0)
        if r.run_at.year == 2027:
            assert r.landed == 0 and r.dead_lettered == sum(plain[r.run_at, r.source_id])
        if r.run_at.year == 2028:
            assert r.withdrawn == sum(plain[dt.datetime(2027, 1, 1), r.source_id])
    assert set(plain) == {(r.run_at, r.source_id) for r in runs}


def test_repeated_keys_count_once_in_a_plain_session(spark):
    plain = spark.newSession()
    plain.conf.unset(payload.REPEATED_KEYS)
    spark.conf.unset(payload.REPEATED_KEYS)
    got = keys_of(plain, ['{"id": "x", "id": 2}', '{"id": 2, "id": "x"}'])
    assert got == {'{"id": "x", "id": 2}': [], '{"id": 2, "id": "x"}': ["id"]}
