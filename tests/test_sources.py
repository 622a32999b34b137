"""Sources and sinks: delimited text, JDBC, the versioned dataset store and named datasets."""

import os
import uuid

import pytest

from oracle import diff, rows
from parcelcalc.sources.datasets import DatasetStore
from parcelcalc.sources.delimited import read_delimited, read_reports


def test_delimited_keeps_quotes_spaces_and_missing_values(spark, scratch):
    path = os.path.join(scratch, "extract.csv")
    # Made-up extract lines: quoted values with separators, doubled quotes, padding,
    # a no-break space, a decomposed umlaut, an empty quoted value and a NULL.
    text = (
        "a;b;c\n"
        '"x";"";\n'
        '" y ";"q""uote;";"z"\n'
        '"0012";" Müller";"Müller"\n'
    )
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    got = read_delimited(spark, path, ["a", "b", "c"]).collect()
    assert [tuple(r) for r in got] == [("x", "", None), (" y ", 'q"uote;', "z"), ("0012", " Müller", "Müller")]


def test_delimited_fails_on_wrong_field_count(spark, scratch):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a;b;c\n"x";"y";"z"\n"only";"two"\n')
    with pytest.raises(Exception):
        read_delimited(spark, path, ["a", "b", "c"]).collect()


def test_delimited_fails_on_wrong_header(spark, scratch):
    path = os.path.join(scratch, "header.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('a;x;c\n"1";"2";"3"\n')
    with pytest.raises(Exception):
        read_delimited(spark, path, ["a", "b", "c"]).collect()


def test_store_versions_switch_and_never_overwrite(spark, scratch):
    store = DatasetStore(spark, scratch)
    assert not store.exists("d")
    v1 = store.write("d", spark.range(3))
    v2 = store.write("d", spark.range(5), kind="rekey", source=v1)
    assert store.read("d").count() == 5 and store.read("d", v1).count() == 3
    state = store.state("d")
    assert state["current"] == v2 and state["previous"] == v1 and state["source"] == v1
    store.switch("d", v1, kind="restore", aside=v2)
    assert store.read("d").count() == 3 and store.state("d")["aside"] == v2
    with pytest.raises(Exception):
        spark.range(1).write.mode("errorifexists").parquet(store.version_path("d", v1))


def test_store_ignores_half_written_versions(spark, scratch):
    store = DatasetStore(spark, scratch)
    spark.range(2).write.parquet(store.version_path("d", "unfinished"))
    assert not store.exists("d")
    store.write("d", spark.range(4))
    assert store.read("d").count() == 4


def _reports(folder, *files):
    os.makedirs(folder)
    for number, text in enumerate(files):
        with open(os.path.join(folder, f"{number}.txt"), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    return folder


def test_reports_leave_out_the_first_lines_of_each_file(spark, scratch):
    start = 'Report; "July\n\n"a";"b"\na;b\n'
    path = _reports(os.path.join(scratch, "r"), start + '" x ";""\n;"q""u;o"\n"a";"b"\n', start + '"2";"3"\n"2";"3"\n', start)
    expected = sorted([(" x ", ""), (None, 'q"u;o'), ("a", "b"), ("2", "3"), ("2", "3")], key=str)
    got = read_reports(spark, path, ["a", "b"], 3)
    assert sorted(map(tuple, got.collect()), key=str) == expected and got.count() == 5
    # Later splits of a long file hold rows only.
    long = _reports(os.path.join(scratch, "long"), start + "".join(f'"{i}";"{i}"\n' for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_reports(spark, long, ["a", "b"], 3)
        assert rows.select("a").distinct().count() == rows.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("body", ['a;b\n"1"\n', 'a;b\n"1";"2";"3"\n', 'a;c\n"1";"2"\n'])
def test_reports_with_a_wrong_line_or_header_fail(spark, scratch, body):
    path = _reports(os.path.join(scratch, "r"), "Report\n" + body)
    for use in (lambda rows: rows.count(), lambda rows: rows.select("a").collect()):
        with pytest.raises(Exception, match="MALFORMED|unexpected header"):
            use(read_reports(spark, path, ["a", "b"], 1))
