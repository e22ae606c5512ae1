"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import json
import math
from pathlib import Path

import duckdb

from larder.schemas import INPUT_SCHEMAS


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_rows(df, expected)


def assert_rows(df, expected):
    """Assert that `df` contains exactly the expected rows, in any order. Floats are compared with a tolerance."""
    actual, expected = _sort_rows(map(tuple, df.collect())), _sort_rows(
        map(tuple, expected)
    )
    mismatches = [
        pair for pair in zip(actual, expected, strict=False) if not _rows_match(*pair)
    ]
    assert not mismatches, f"first differing rows (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"surplus rows: {(actual[len(expected) :] or expected[len(actual) :])[:3]}"


def measure_rows_scanned(spark, action, folder):
    """Return the number of rows `action` reads from files, using an event log written to `folder`."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in _collect_task_metrics(spark, action, folder)
    )


def measure_shuffle_bytes(spark, action, folder):
    """Return the number of shuffle bytes `action` writes, using an event log written to `folder`."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for task in _collect_task_metrics(spark, action, folder)
    )


def _collect_task_metrics(spark, action, folder):
    jvm = spark._jvm
    context = spark.sparkContext._jsc.sc()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _sort_rows(rows):
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value) for value in row if not isinstance(value, float)
        ],
    )


def _rows_match(actual, expected):
    return len(actual) == len(expected) and all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and b is not None
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
