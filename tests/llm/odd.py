"""Document tables that tests build: odd rows, and columns whose names an operator may use itself."""

from pyspark.sql import DataFrame, SparkSession

SCHEMA = ("doc_id long, text string, score string, predicted string, n_words string, items string, code string, "
          "part string, group string, line string")


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    return spark.createDataFrame([(i, t, *["own"] * 8) for i, t in rows], SCHEMA).repartition(3)


#: Nulls, repeated rows, ties, an empty text, white space only, and a very long text.
ODD = [(None, None), (None, "no id here at all"), (3, None), (4, ""), (5, " \t\n "), (6, "one"), (7, "one two three"),
       (7, "one two three"), (8, "Zoë née Ångström 東京   \x1f x"), (9, "word and more words " * 20_000)]
