"""Large headed CSV files read in splits."""

import csv
import os
import random
import tempfile

import pytest

from tabsmith.sources.export import read_export

SCHEMA = "id bigint, name string, price double"


def _folder(files: dict[str, str]) -> str:
    folder = tempfile.mkdtemp(prefix="export-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def _expected(folder: str) -> list[tuple]:
    rows = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8", newline="") as f:
            for r in csv.DictReader(f):
                rows.append((int(r["id"]), r["name"] or None, float(r["price"]) if r["price"] else None))
    return sorted(rows, key=repr)


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("split_bytes", [101, 1 << 20])
def test_any_split_gives_the_rows_of_a_csv_reader(spark, split_bytes):
    # Made-up names with every character that matters to the format.
    rng = random.Random(3)
    files = {}
    for number, end in enumerate(["\n", "\r\n"]):
        lines = ["price,id,name,note" if number else "id,name,price"]
        for i in range(40):
            name = "".join(rng.choice(['a', ' ', ',', '\n', '""', '\\', '宿']) for _ in range(rng.choice([0, 3, 12, 90])))
            price = rng.choice(["", '""', "1.5", '"20"'])
            lines.append(f'{price},{i},"{name}",x' if number else f'{i},"{name}",{price}')
        files[f"{number}.csv"] = end.join(lines) + end * number
    folder = _folder(files)
    df = read_export(spark, folder, SCHEMA, malformed="bad", split_bytes=split_bytes)
    assert df.where("bad is not null").count() == 0
    assert _rows(df.drop("bad")) == _expected(folder)


def test_a_large_file_is_read_by_many_tasks(spark):
    folder = _folder({"a.csv": "id,name,price\n" + "".join(f'{i},"x",1\n' for i in range(2000))})
    df = read_export(spark, folder, SCHEMA, split_bytes=1024)
    assert df.rdd.getNumPartitions() > 8
    assert df.count() == 2000


def test_malformed_records_are_set_aside_with_their_text(spark):
    text = 'id,name,price\n1,a,2\nx,b,3\n2,c\n3,d,4,5\n\n4,e,6\n5,"never closed,7\n8,f,9\n'
    for split_bytes in (16, 1 << 20):
        df = read_export(spark, _folder({"a.csv": text}), SCHEMA, malformed="bad", split_bytes=split_bytes)
        assert {r.id for r in df.where("bad is null").collect()} == {1, 4}
        assert {r.bad for r in df.where("bad is not null").collect()} == {"x,b,3", "2,c", "3,d,4,5", '5,"never closed,7\n8,f,9'}


def test_headings_decide_columns(spark):
    assert read_export(spark, _folder({"a.csv": ""}), SCHEMA).collect() == []
    assert read_export(spark, _folder({"a.csv": "id,name,price"}), SCHEMA).collect() == []
    # The heading of another file and a record that repeats the heading are ordinary text.
    twice = _folder({"a.csv": "name,id,price\nname,1,\n", "b.csv": "﻿id,name,price\n2,b,\n"})
    assert _rows(read_export(spark, twice, SCHEMA)) == [(1, "name", None), (2, "b", None)]
    with pytest.raises(ValueError, match="no column price"):
        read_export(spark, _folder({"a.csv": "id,name\n1,a\n"}), SCHEMA)
