import os
import tempfile

import pytest

from loomix.sources.files import read_delimited, read_json, read_text
from loomix.sources.lines import split_delimited


def _write(name, text):
    folder = tempfile.mkdtemp(prefix="src-")
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return folder


def test_delimited_typed_read_and_strict_failure(spark):
    good = _write("p.csv", "ann, 31\nbob,7\n")
    rows = sorted(tuple(r) for r in read_delimited(spark, good, "name string, age bigint").collect())
    assert rows == [("ann", 31), ("bob", 7)]
    bad = _write("p.csv", "ann,31\nbob,seven\n")
    with pytest.raises(Exception):
        read_delimited(spark, bad, "name string, age bigint").collect()
    lenient = read_delimited(spark, bad, "name string, age bigint", strict=False).collect()
    assert sorted((r.name, r.age) for r in lenient) == [("ann", 31), ("bob", None)]


def test_json_lines_infer_missing_fields_as_null(spark):
    folder = _write("p.json", '{"name": "ann", "age": 31}\n{"name": "bob"}\n')
    df = read_json(spark, folder)
    assert set(df.columns) == {"name", "age"}
    assert sorted((r.name, r.age) for r in df.collect()) == [("ann", 31), ("bob", None)]


def test_text_read_keeps_every_line(spark):
    folder = _write("t.txt", "a b\n\n  c\n")
    assert [r.value for r in read_text(spark, folder).collect()] == ["a b", "", "  c"]


def test_run_time_column_names_and_rejects(spark):
    df = spark.createDataFrame([("1::x5:: 3",), ("1::2",), ("",)], "line string")
    ok, rejected = split_delimited(df, ["a", "b", "c"], "::")
    assert [tuple(r) for r in ok.collect()] == [("1", "x5", "3")]
    assert sorted(r.line for r in rejected.collect()) == ["", "1::2"]
