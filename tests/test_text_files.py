"""Readers of records that span lines."""

from __future__ import annotations

import csv
import json

from kavir.sources.files import read_json_arrays, read_quoted_csv

#: Made-up cells with everything that needs care.
CELLS = ['plain', 'a, "quoted" b', 'two\nlines', 'win\r\nbreak', ' spaces ', 'C:\\dir\\', '\\"', '-', '[]', 'فیلم\u200c', '"', "x" * 5000]


def test_quoted_csv(spark, tmp_path):
    rows = [[a, b] for a in CELLS for b in [*CELLS, "", "N/A", "N/A "]]
    for part in range(3):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, quoting=csv.QUOTE_ALL, lineterminator="\n")
            writer.writerow(["a", "b"])
            writer.writerows(rows[part::3])
    want = [(a, None if b in ("", "N/A") else b) for a, b in rows]
    for path, expected in ((tmp_path, want), (tmp_path / "1.csv", want[1::3])):
        got = [tuple(r) for r in read_quoted_csv(spark, str(path), ["a", "b"]).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_json_arrays(spark, tmp_path):
    rows = [{"id": c, "list": x} for c in CELLS for x in (None, [], [{"d": "2020-01-01 00:00:00"}, {"d": None}])]
    for part in range(2):
        text = json.dumps(rows[part::2], indent=1, ensure_ascii=bool(part))
        (tmp_path / f"{part}.json").write_text(text, encoding="utf-8" if part else "utf-8-sig")
    got = read_json_arrays(spark, str(tmp_path), "id string, list array<struct<d:string>>").collect()
    want = [(r["id"], None if r["list"] is None else [x["d"] for x in r["list"]]) for r in rows]
    assert sorted(((r.id, r.list and [x.d for x in r.list] if r.list is not None else None) for r in got), key=repr) == sorted(want, key=repr)
