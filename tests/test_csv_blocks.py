"""Stored CSV files read by many tasks give the same records however they are cut, on made-up files."""

import csv
import io
import os
import random

import pytest

from tableprism.sources import csv_blocks, csv_text


@pytest.fixture(scope="module")
def files(scratch):
    """Fields with quotes, commas and line ends; blank lines, CRLF, stray quotes, a byte-order mark, no final line end."""
    rng = random.Random(1)
    pieces = ["a", "é", '"', '""', ",", "\n", "\r\n", " ", "x,y", "long " * 30, ""]
    out = {}
    for name in ("one.csv", "deep/two.CSV"):
        text = io.StringIO()
        writer = csv.writer(text, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow(["id", 'a "name"\nof two lines', "note"])
        for i in range(120):
            writer.writerow([i, *["".join(rng.choices(pieces, k=rng.randint(0, 5))) for _ in range(2)]])
        out[name] = text.getvalue()
    out["marked.csv"] = '﻿"note",id\n\n5" pipe,1\n\nb"\n"x\n\ny",2'
    out |= {"empty.csv": "", "header.csv": "id,note\n", "other.txt": "id\n1\n", "one_line.csv": "id"}
    root = f"{scratch}/csv-blocks"
    for name, text in out.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return root, out


@pytest.mark.parametrize("block", [7, 64, 1000, 1 << 20])
def test_records_do_not_depend_on_blocks(spark, files, block):
    root, texts = files
    rows = [(n, n, t) for n, t in texts.items() if n.lower().endswith(".csv")]
    parsed = csv_text.parse_bodies(spark.createDataFrame(rows, "upload_id string, file_key string, body string"))
    want = {(r.file_key, r.record_no, *[dict(zip(r.names, r.fields)).get(c) for c in ("note", "id", "none")]) for r in csv_text.records(parsed).collect()}
    got = [tuple(r) for r in csv_blocks.read_csv_columns(spark, root, ["note", "id", "none"], block_bytes=block).collect()]
    assert set(got) == want and len(got) == len(want) > 240


def test_both_states_of_a_range():
    assert csv_blocks.scan(b'x",1\nb,2\n\n"c', False) == (0, 3, True)
    assert csv_blocks.scan(b'x",1\nb,2\n\nc', True) == (5, 2, False)
    assert csv_blocks.scan(b"only text\n", True) == (None, 0, True)
