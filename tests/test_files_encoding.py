import pytest
from pyspark.sql import functions as F

from fillwise.operators.encoding import levels_of, one_hot
from fillwise.sources.files import read_labeled, records_to_table, write_table


def test_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1.5, "a", 1), (float("nan"), None, 0), (None, "b", 1)], "x double, c string, y int")
    write_table(df, str(tmp_path / "t"), "csv")
    back = read_labeled(spark, str(tmp_path / "t"), "y", "csv")
    rows = sorted(back.collect(), key=lambda r: (r["y"], r["c"] or ""))
    assert [r["y"] for r in rows] == [0, 1, 1]
    assert all(r["x"] is None or r["x"] == 1.5 for r in rows)
    with pytest.raises(ValueError):
        read_labeled(spark, str(tmp_path / "t"), "missing_label", "csv")


def test_records_to_table_absent_keys_and_label_name(spark):
    df = spark.createDataFrame([(0, {"a": 1.0, "y": 5.0}, True), (1, {"b": 2.0}, False)],
                               "seq long, features map<string,double>, label boolean")
    out = {r["seq"]: r for r in records_to_table(df, "features", "label", "y").collect()}
    assert out[0]["a"] == 1.0 and out[0]["b"] is None and out[0]["feature_y"] == 5.0 and out[0]["y"] is True
    assert out[1]["a"] is None and out[1]["b"] == 2.0 and out[1]["y"] is False


def test_one_hot_against_brute_force(spark, tmp_path):
    rows = [(1, "steel"), (2, "Steel "), (3, None), (4, "steel"), (5, "zinc"), (6, "Steel")]
    df = spark.createDataFrame(rows, "id long, m string")
    lv = levels_of(df, ["m"])
    assert lv["m"] == sorted({r[1] for r in rows if r[1]}, key=lambda s: s.encode())
    one_hot(df, ["m"]).write.parquet(str(tmp_path / "encoded"))
    encoded = spark.read.parquet(str(tmp_path / "encoded"))
    assert [encoded.schema[f"m_{i}"].metadata["level"] for i in range(len(lv["m"]))] == lv["m"]
    out = {r["id"]: r.asDict() for r in encoded.collect()}
    for i, v in rows:
        for n, level in enumerate(lv["m"]):
            assert out[i][f"m_{n}"] == (1 if v == level else 0)
    dropped = one_hot(df, ["m"], drop_first=True)
    assert "m_0" not in dropped.columns and len(dropped.columns) == len(lv["m"])
