"""Positional ids across uneven splits, and CSV line numbers across file splits."""

from __future__ import annotations

import os
import random

import pytest

from ledgerline.operators.positions import number_rows, running_total


def test_number_rows_matches_sorted_positions(spark):
    rng = random.Random(7)
    # Three made-up files of very unequal size; keys arrive shuffled.
    data = [(f"f{f}", line) for f, size in ((0, 5), (1, 3000), (2, 40)) for line in range(2, size + 2)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "src_file string, src_line bigint").repartition(7)
    got = {(r.src_file, r.src_line): r.pos for r in number_rows(df, ["src_file", "src_line"], "pos", partitions=5).collect()}
    expected = {key: i + 1 for i, key in enumerate(sorted(data))}
    assert got == expected


def test_number_rows_single_group_larger_than_partitions(spark):
    df = spark.range(0, 5000).selectExpr("'hot' AS k", "5000 - id AS line")
    got = sorted((r.line, r.pos) for r in number_rows(df, ["k", "line"], "pos", partitions=8).collect())
    assert [p for _, p in got] == list(range(1, 5001))


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_running_total_across_partitions(spark):
    rows = [(i, None if i % 7 == 0 else i * 3 % 11) for i in range(200)]
    df = spark.createDataFrame(rows, "i int, v int").repartition(5)
    got = {r.i: r.t for r in running_total(df, ["i"], "v", "t", partitions=6).collect()}
    total, expected = 0, {}
    for i, v in rows:
        total += v or 0
        expected[i] = total
    assert got == expected
