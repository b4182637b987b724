"""Tokenizers and word counts against plain-Python versions."""

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from brute import line_tokens, trimmed_tokens
from compare import as_bag, diff
from tallystream.operators import words as W
from tallystream.plans import words
from tallystream.sources.topics import RECORD_SCHEMA

# Lines and their tokens under each tokenizer.
CASES = [
    ("a b a", ["a", "b", "a"], ["a", "b", "a"]),
    ("a  b", ["a", "", "b"], ["a", "", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], [""]),
    ("   ", [], [""]),
    ("a\tb", ["a\tb"], ["a\tb"]),
    ("\ta b\t", ["\ta", "b\t"], ["a", "b"]),
    ("A a,", ["A", "a,"], ["A", "a,"]),
    ("x\r", ["x\r"], ["x"]),
    ("﻿y z　", ["﻿y", "z　"], ["﻿y", "z　"]),
]


def test_line_tokenizer_cases(spark):
    lines = spark.createDataFrame([("f", i, v) for i, (v, _, _) in enumerate(CASES)],
                                  "file_path string, line_no long, value string")
    got = defaultdict(list)
    for r in W.tokenize_lines(lines).orderBy("line_no", "pos").collect():
        got[r.line_no].append(r.token)
    for i, (value, want, _) in enumerate(CASES):
        assert got.get(i, []) == want, value
        assert line_tokens(value) == want


def test_trimmed_tokenizer_cases(spark):
    t = dt.datetime(2025, 3, 3)
    recs = [(None, v.encode(), "message", 0, i, t, 0) for i, (v, _, _) in enumerate(CASES)]
    recs.append((None, None, "message", 0, len(CASES), t, 0))
    df = spark.createDataFrame(recs, RECORD_SCHEMA)
    got = defaultdict(list)
    for r in W.tokenize_trimmed(df).orderBy("offset", "pos").collect():
        got[r.offset].append(r.token)
    for i, (value, _, want) in enumerate(CASES):
        assert got.get(i, []) == want, value
        assert trimmed_tokens(value) == want
    assert len(CASES) not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_word_counts_match_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    counts = Counter()
    total = 0
    for r in pq.read_table(f"{tables}/message_log.parquet").to_pylist():
        text = None if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        for tok in trimmed_tokens(text):
            counts[(ts, tok)] += 1
            total += 1
    got = as_bag(words.batch_word_counts(spark, tables).collect())
    want = as_bag((ts, w, n) for (ts, w), n in counts.items())
    assert got == want, diff(got, want)
    assert words.tokenize_trimmed(spark, tables).count() == total
    preview = defaultdict(list)
    for (ts, w), n in counts.items():
        preview[ts].append((w, n))
    want_preview = as_bag((ts, w, n) for ts, items in preview.items() for w, n in sorted(items)[:10])
    assert as_bag(words.batch_preview(spark, tables).collect()) == want_preview


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_counts_and_running_totals_match_brute_force(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    per_file = defaultdict(Counter)
    stamp = {}
    for r in pq.read_table(f"{tables}/line_files.parquet").to_pylist():
        stamp[r["file_path"]] = r["modified_at"]
        for tok in line_tokens(r["value"]):
            per_file[r["file_path"]][tok] += 1
    got = as_bag(words.file_word_counts(spark, tables).collect())
    assert got == as_bag((f, w, n) for f, c in per_file.items() for w, n in c.items())
    running, want = Counter(), []
    for f in sorted(per_file, key=lambda p: (stamp[p], p)):
        for w, n in per_file[f].items():
            running[w] += n
            want.append((f, w, running[w]))
    got_running = as_bag(words.running_word_totals(spark, tables).collect())
    assert got_running == as_bag(want), diff(got_running, as_bag(want))
    payload = {(r.topic, r.partition, r.offset): r.text
               for r in words.payload_text(spark, tables).collect()}
    for r in pq.read_table(f"{tables}/message_log.parquet").to_pylist():
        v = r["value"]
        assert payload[(r["topic"], r["partition"], r["offset"])] == (
            None if v is None else v.decode("utf-8", errors="replace"))
