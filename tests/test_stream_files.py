"""The stream of bucket objects against the batch job, over several batches, repeated epochs and restarts."""

import datetime as dt

import pytest

from lakeline.plans import streams
from lakeline.streaming import files as stream_files


def records(df):
    return sorted((r.source_id, r.data, r.metadata["key"]) for r in df.collect())


def test_objects_of_one_moment_in_different_batches_are_both_read(spark, tmp_path):
    # Objects and their source made up for the test; the last one arrives with an old time.
    tables = str(tmp_path / "tables")
    spark.createDataFrame([("f", "s3", '{"bucket": "b"}', None, dt.datetime(2024, 1, 1))],
                          "source_id string, source_type string, config string, schema_name string, registered_at timestamp_ntz"
                          ).write.parquet(f"{tables}/source_registry.parquet")
    for name, day in (("a", 5), ("b", 5), ("c", 1)):
        spark.createDataFrame([(f"s3://b/{name}.json", "[{}, 1]", dt.datetime(2024, 1, day), 7)],
                              "path string, content string, modified_at timestamp_ntz, size bigint").write.mode("append").parquet(f"{tables}/object_files.parquet")
        got = streams.stream_files(spark, tables, str(tmp_path / "out"))
    assert sorted((r.path[-6:], r.accepted, r.rejected) for r in got.collect()) == [(f"{n}.json", 1, 1) for n in "abc"]
