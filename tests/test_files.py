"""Readers of export files and of reference tables kept as JSON. All file contents are made up."""

import json

import pytest

from roamledger.sources import reference_json
from roamledger.sources.exports import scan_exports, scan_feeds


def test_columns_are_taken_by_position_and_text_stays_as_it_is(spark, tmp_path):
    folder = tmp_path / "tokopedia"
    folder.mkdir()
    (folder / "Semua pesanan 00.csv").write_text('a,b,c\n A1 ,x,"1,5 ""big""\nline"\n"",y,\n', encoding="utf-8")
    (folder / "b.csv").write_text("other,names,here\nÜ\\,x,2\n", encoding="utf-8")
    got = scan_exports(spark, str(folder), {"revenue": 2, "invoice": 0}).orderBy("source_file", "row_no").collect()
    assert [tuple(r) for r in got] == [('1,5 "big"\nline', " A1 ", "Semua pesanan 00.csv", 1), (None, None, "Semua pesanan 00.csv", 2),
                                       ("2", "Ü\\", "b.csv", 1)]


def test_missing_files_are_an_error_only_where_the_feed_is_required(spark, tmp_path):
    (tmp_path / "usage").mkdir()
    (tmp_path / "usage" / "u.csv").write_text("h\n" + "-,-,-,1,-,-,A,-,5,t\n")
    layouts = {"usage": {"sim_id": 3, "ts": 9}, "shopee": {"invoice": 0}}
    assert [tuple(r) for r in scan_feeds(spark, str(tmp_path), layouts).collect()] == [("usage", "u.csv", ["1", "t"])]
    with pytest.raises(FileNotFoundError):
        scan_feeds(spark, str(tmp_path), {"order": {"invoice": 0}})


def test_keyed_json_in_its_order_with_usual_values(spark, tmp_path):
    path = tmp_path / "map.json"
    path.write_text(json.dumps({"_meta": "notes", "ZED": {"patterns": ["B", "É"], "group": "Zed", "region": "ASIA"}, "_old": {},
                                "ABC": {"patterns": [], "group": "Abc \"x\"", "region": "EU", "region_group": "EUROPE", "regions": ["EU", "UK"],
                                        "force_include": True}}, indent=1, ensure_ascii=False))
    assert [tuple(r) for r in reference_json.read_destinations(spark, str(path)).orderBy("position").collect()] == [
        ("ZED", 0, ["B", "É"], "Zed", "ASIA", "OTHER", ["ASIA"], False), ("ABC", 1, [], 'Abc "x"', "EU", "EUROPE", ["EU", "UK"], True)]
    path.write_text('{"_note": 1, "Korvale": 4.5, "Palmera": 0}')
    assert [tuple(r) for r in reference_json.read_pairs(spark, str(path), "country", "rate", "double").collect()] == [("Korvale", 4.5), ("Palmera", 0.0)]
