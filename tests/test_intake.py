"""CSV without loss, types of text feeds, name lookup, exclusion lists and level codes."""

import datetime as dt
import math

import numpy as np
import pytest

from tessera.functions.text import spelling_key
from tessera.operators.categorical import apply_codes, level_codes
from tessera.operators.frames import text_feed_types, with_types
from tessera.operators.joins import except_keys, lookup_enrich
from tessera.operators.ordered import slice_rows
from tessera.plans import catalogue, music, rentals
from tessera.sources.files import csv_scan, csv_sink
from tests.compare import assert_same

# texts that careless CSV handling damages
TEXTS = ['a,b', '"', '""x"', "it's", "back\\slash\\", '\\"', "two\nlines", "old\rmac", "dos\r\nend", "end\r", " padded ", "\ttab\t",
         "é ñ 漢", "#no comment", "null", "N/A", "-", "0", ",", "\n", " ", "['A', \"B's\"]"]


@pytest.mark.parametrize("fn,sql", [
    (music.track_training_set, music.TRACK_TRAINING_SET_SQL),
    (rentals.listing_level_codes, rentals.LISTING_LEVEL_CODES_SQL),
    (catalogue.title_country_codes, catalogue.TITLE_COUNTRY_CODES_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_matches_sql(spark, root, odd_root, fn, sql):
    for folder in (root, odd_root):
        assert_same(fn(spark, folder), folder, sql)


def test_csv_keeps_every_field(spark, tmp_path):
    numbers = [0.1 + 0.2, -1e-300, 1.7976931348623157e308, float("inf"), None, math.pi]
    rows = [(i, text, numbers[i % 6], 2**62 + i) for i, text in enumerate(TEXTS)] + [(90, "", 1.0, None), (91, "NA", 1.0, 1), (92, None, None, 1)]
    table = spark.createDataFrame(rows, "id long, text string, x double, big long")
    csv_sink(table.select("x", "text", "big", "id").repartition(3), str(tmp_path / "set"), lossless=True)
    back = csv_scan(spark, str(tmp_path / "set"), table.schema.simpleString()[7:-1].replace(":", " ") + ", absent date")
    assert back.columns == [*table.columns, "absent"]
    assert sorted(tuple(r) for r in back.collect()) == [(i, None if t in ("", "NA") else t, x, b, None) for i, t, x, b in rows]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_scan(spark, str(tmp_path / "set"), "id long, text long, x double, big long").collect()


def test_slice_rows(spark):
    rows = spark.createDataFrame([(i, i // 4) for i in range(23)], "id long, v long").repartition(5)
    ids = lambda *span: sorted(r.id for r in slice_rows(rows, "v", "id", *span).collect())
    for span in [(0, -3), (0, -23), (0, -40), (-5,), (-40,), (4, 9), (20, 99), (30,), (-6, -2)]:
        begin, end = (*span, None)[:2]
        assert ids(*span) == list(range(23))[begin:end], span


def test_codes_do_not_depend_on_partitions(spark):
    rows = [(i, f"l{i * 7 % 300 // 3}" if i % 11 else None, i * 31 % 97) for i in range(900)]
    want, seen = {}, sorted({r[2] for r in rows})
    for _, level, _ in rows:
        if level is not None:
            want.setdefault(level, len(want) + 1)
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "id long, level string, host long").repartition(parts)
        book = level_codes(df, {"level": "id", "host": "host"})
        coded = apply_codes(df.union(spark.createDataFrame([(999, "new", 5000)], df.schema)), book, ["level", "host"]).collect()
        assert len(coded) == 901
        assert all(r.level_code == want.get(r.level) for r in coded)
        assert all(r.host_code == (seen.index(r.host) + 1 if r.host < 97 else None) for r in coded)


def test_lookup_by_spelling(spark):
    names = spark.createDataFrame([("São  Tomé",), ("SAO TOME ",), ("Łódź",), ("nowhere",), (None,)], "name string")
    table = spark.createDataFrame([(" sao tome", "ST"), ("São Tomé", None), ("łódz", None)], "place string, code string")
    got = {r.name: (r.matched, r.code) for r in lookup_enrich(names, "name", table, "place", "code").collect()}
    assert got == {"São  Tomé": (True, "ST"), "SAO TOME ": (True, "ST"), "Łódź": (True, None), "nowhere": (False, None), None: (False, None)}
    assert names.select(spelling_key("name")).count() == 5


def test_exclusion_lists(spark):
    ids = lambda *values: spark.createDataFrame([(v,) for v in values], "id long")
    kept, excluded = except_keys(ids(1, 2, 2, 3, 4, None), "id", {"old": ids(2, 3, 77, None), "bad": ids(3, 3)})
    assert sorted(r.id or 0 for r in kept.collect()) == [0, 1, 4]
    assert {r.id: r.reasons for r in excluded.collect()} == {2: ["old"], 3: ["bad", "old"]}


def test_types_of_text_columns(spark):
    columns = {
        "flag": (["TRUE", "FALSE", "NULL"], "boolean"), "whole": (["1", "-20", "0"], "bigint"), "wide": (["1", "9223372036854775808", "2"], "double"),
        "real": (["1", "2.5e-3", "-Infinity"], "double"), "nan": (["NaN", "NULL", None], "double"), "day": (["2024-02-29", "NULL", "1999-12-31"], "date"),
        "no day": (["2023-02-29", "2024-01-01", "NULL"], "string"), "padded": (["007", "8", "9"], "string"), "plus": (["+1", "2", "3"], "string"),
        "space": ([" 1", "2", "3"], "string"), "none": (["NULL", "NULL", None], "string"), "mixed": (["TRUE", "1", "0"], "string"), "lower": (["true", "FALSE", "NULL"], "string"),
    }
    feed = spark.createDataFrame(list(zip(*(v for v, _ in columns.values()))), ", ".join(f"`{c}` string" for c in columns))
    found = text_feed_types(feed)
    assert {c: t for c, (t, _) in found.items()} == {c: t for c, (_, t) in columns.items()}
    assert all(n == sum(v in ("NULL", None) for v in columns[c][0]) for c, (_, n) in found.items())
    typed = with_types(feed, {c: t for c, (t, _) in found.items()}).collect()
    assert typed[0]["day"] == dt.date(2024, 2, 29) and typed[2]["real"] == -math.inf and typed[1]["whole"] == -20 and typed[2]["flag"] is None
