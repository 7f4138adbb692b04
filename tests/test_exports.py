"""Cleaning of CSV exports."""

from pyspark.ml.functions import array_to_vector

from regimeflow.plans.exports import clean_csv
from regimeflow.plans.modeling import _fit_forest, _score
from regimeflow.sources.tables import read_csv_table, write_csv_table


def test_clean_csv_keeps_text_and_drops_empty_records(spark, tmp_path):
    # Made-up records with everything that CSV has to quote.
    rows = [("NA", 'say "hi", \\ now'), ("null", "two\r\nlines\rand\u2028more"), ("007", None), (None, None), (" ", ""),
            ("007", None), ('"', "a\\"), ("#x", ",")]
    raw, clean, again = (str(tmp_path / name) for name in ("raw", "clean", "again"))
    write_csv_table(spark.createDataFrame(rows, "title string, text string"), raw)
    assert clean_csv(spark, raw, clean) == (7, 1)
    got = sorted(tuple(r) for r in read_csv_table(spark, clean).na.fill("").collect())
    assert got == sorted([("NA", 'say "hi", \\ now'), ("null", "two lines and more"), ("007", ""), ("", ""), ("007", ""),
                          ('"', "a\\"), ("#x", ",")])
    assert clean_csv(spark, clean, again) == (6, 1)
    assert sorted(tuple(r) for r in read_csv_table(spark, again).na.fill("").collect()) == [r for r in got if r != ("", "")]


def test_counted_records_do_not_stop_later_models(spark, tmp_path):
    rows = [(0.0, [0.0, 1.0]), (1.0, [1.0, 0.0])] * 5
    write_csv_table(spark.createDataFrame([("a",)], "title string"), str(tmp_path / "raw"))
    clean_csv(spark, str(tmp_path / "raw"), str(tmp_path / "clean"))
    data = spark.createDataFrame(rows, "y double, x array<double>").withColumn("x", array_to_vector("x"))
    model, constant = _fit_forest(data, "x", "y")
    assert {(r.y, r.p > 0.5) for r in _score(model, constant, data, "x", "p").collect()} == {(0.0, False), (1.0, True)}
