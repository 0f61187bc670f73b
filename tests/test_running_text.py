import random
import re

from pyspark.sql import functions as F

from lexicast.functions.text import split_records
from lexicast.plans import prediction
from lexicast.profiles import TextProfile

PROFILE = TextProfile("[a-z]", ("stop",))


def from_counts(texts):
    """The same table by way of the counts of all n-grams."""
    lines = texts.select(F.explode(split_records(F.col("text"))).alias("text"))
    return prediction.build_prediction_table(lines, "text", PROFILE)


def rows(table):
    return sorted(map(tuple, table.select("w1", "w2", "w3", "p", "rank").collect()))


def test_text_without_words(spark):
    df = spark.createDataFrame([(None,), ("1 2",)], "text string")
    assert rows(prediction.text_prediction_table(df, PROFILE)) == []
