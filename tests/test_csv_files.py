"""Test that the CSV reader matches Python's csv module regardless of how Spark splits a file into blocks."""

import csv
import io
import pickle
import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.sources.csv_blocks import RecordJoiner
from jobmart.sources.csv_files import read_csv
from tests.brute_force import parse_csv_rows
from tests.support import assert_same_rows, collect_sorted_rows

CSV_FRAGMENTS = ["a", "é", ",", '"', '""', "\n", "\r\n", " "]
# Synthetic files. Some deliberately have mixed line endings or malformed quoting.
FILES = {
    "crlf_header.csv": "title,company\r\na,A\nb,B\nc,C\n",
    "lf_header.csv": "title,company\na,N/A\r\nb,\r\n\r\n",
    "stray.csv": 'title\n27" screens\nplain\n32" screens\n"closed" early"\n',
    "spanning.csv": 'title,company\n"'
    + 'a ""quoted"" line,\r\n\n' * 400
    + '",A\nlast,"B"',
    "late_header.csv": "\ufeff"
    + "\n" * 700
    + '"a title\n'
    + "of many lines\n" * 60
    + '",company\n1,2,3\n4',
    "unclosed.csv": 'title\nfine\n"never closed\n' + "swallowed\n" * 40 + "end",
    "only_header.csv": "title\n",
    "empty.csv": "",
    "random.csv": "a,b,c\n"
    + "".join(random.Random(0).choices(CSV_FRAGMENTS, k=3_000))
    + "a",
}


@pytest.mark.parametrize("block_bytes", [251, 3_000, 1 << 27])
def test_records_match_python_csv_reader_for_any_block_size(
    spark, configure, tmp_path, block_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": str(block_bytes)})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    expected = []
    for file_id, (name, text) in enumerate(sorted(FILES.items()), 1):
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
        header, *records = parse_csv_rows(text)
        expected += [
            (file_id, row_number, name, header, fields)
            for row_number, fields in enumerate(records, 1)
        ]

    records, file_counts = read_csv(spark, str(tmp_path))
    assert_same_rows(
        records.drop("file_id"),
        [(src_ord, *row[1:]) for src_ord, row in enumerate(expected, 1)],
    )
    assert file_counts == Counter(
        name for text in FILES.values() for name in parse_csv_rows(text)[0]
    )
    assert (
        records.rdd.getNumPartitions() >= sum(map(len, FILES.values())) // block_bytes
    )


def test_text_after_unclosed_quote_is_not_collected_or_broadcast(
    spark, configure, tmp_path, monkeypatch
):
    # Synthetic file with deliberately malformed quoting.
    tail = "".join(f"swallowed line {i}\n" for i in range(20_000)) + "end"
    (tmp_path / "unclosed.csv").write_text(f'title\nfine\n"{tail}')
    configure({"spark.sql.files.maxPartitionBytes": "50000"})
    df_class, payload_sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow
    original_broadcast = spark.sparkContext.broadcast

    def track_size(value):
        payload_sizes.append(len(pickle.dumps(value)))
        return value

    monkeypatch.setattr(
        df_class, "toArrow", lambda df: track_size(original_to_arrow(df))
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: original_broadcast(track_size(value)),
    )
    records = read_csv(spark, str(tmp_path)).records
    assert sum(payload_sizes) < 10_000
    assert [row.fields for row in records.sort("src_ord").collect()] == [
        ["fine"],
        [tail],
    ]


def test_numeric_file_names_are_ordered_numerically(spark, tmp_path):
    for name in ("10.csv", "9.csv", "-3"):
        (tmp_path / name).write_text("title\na\n")
    records = read_csv(spark, str(tmp_path)).records
    assert collect_sorted_rows(records.select("src_ord", "file_id")) == [
        (1, -3),
        (2, 9),
        (3, 10),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=30), st.integers(1, 4))
def test_record_boundaries_match_python_csv_reader(fragments, batch_size):
    text = "".join(fragments) + "a"
    lines = pa.array(text.encode().split(b"\n"))
    joiner = RecordJoiner(None)
    batches = [
        joiner.add(lines[start : start + batch_size])
        for start in range(0, len(lines), batch_size)
    ]
    records = filter(None, [*pa.concat_arrays(batches).to_pylist(), joiner.unfinished])
    parsed = [
        list(csv.reader(io.StringIO(record.decode(), newline="\n")))
        for record in records
    ]
    assert parsed == [[fields] for fields in parse_csv_rows(text)]
