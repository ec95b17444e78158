"""Tables kept between the steps of a job, and numbers read from posts."""

from pyspark.sql import functions as F

from attar.functions.text import parse_int_strict, parse_long_saturating
from attar.sources.storage import stored


def test_later_steps_read_only_the_columns_they_use(spark):
    kept = stored(spark.range(5).withColumn("note", F.lit("n")))
    assert sorted(r.id for r in kept.collect()) == [0, 1, 2, 3, 4]
    assert "ReadSchema: struct<id:bigint>" in kept.select("id")._jdf.queryExecution().executedPlan().toString()


def test_plain_and_other_numbers(spark):
    texts = ["5", "0007", " 5\n", "-3", "٣", "5.0", "", None, "2147483648", "9" * 18, "9" * 25]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", parse_int_strict("t").alias("a"), parse_long_saturating(F.col("t")).alias("b")).orderBy("i").collect()
    assert [r.a for r in rows] == [5, 7, 5, -3, 3, None, None, None, None, None, None]
    assert [r.b for r in rows] == [5, 7, 5, -3, 3, None, None, None, 2**31, 10**18 - 1, 2**63 - 1]
