"""Places that texts mention by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.feeds import xml_corpus_ingest
from tessera.sources.tables import read_table


def letter_words(text: Column) -> Column:
    """Runs of letters, lower-cased once found: some capitals turn into a letter and a mark."""
    return F.transform(F.filter(F.split(text, r"\P{L}+"), lambda w: w != ""), F.lower)


def name_mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Count per page how often each place is named in ``texts`` (page_id, text); ``names`` holds (kind, name).

    Word runs as long as some name are joined to the names by equality, so the work grows with the
    texts and the number of different name lengths, not with the number of names.
    """
    words = names.select("kind", letter_words(F.col("name")).alias("_w")).filter(F.size("_w") > 0)
    places = words.select("kind", F.array_join("_w", " ").alias("place"), F.size("_w").alias("_n")).distinct()
    lengths = [r[0] for r in places.select("_n").distinct().collect()]
    if not lengths:
        lengths = [1]
    runs = (texts.filter("page_id is not null").select("page_id", letter_words(F.col("text")).alias("_w"))
            .withColumn("_n", F.explode(F.array(*map(F.lit, sorted(lengths))))).filter(F.size("_w") >= F.col("_n"))
            .select("page_id", F.explode(F.expr("transform(sequence(1, size(_w) - _n + 1), i -> array_join(slice(_w, i, _n), ' '))")).alias("place")))
    return runs.join(places.drop("_n"), "place").groupBy("page_id", "kind", "place").agg(F.count(F.lit(1)).alias("n_mentions"))


def gazetteer_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballparks and their cities mentioned in articles and in the pages of the XML dump."""
    parks = read_table(spark, data_dir, "parks", "park_name", "city")
    names = parks.select(F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for kind, c in (("park", "park_name"), ("city", "city"))])))
    texts = (read_table(spark, data_dir, "articles", "page_id", F.col("raw_text").alias("text"))
             .unionByName(xml_corpus_ingest(spark, data_dir).select("page_id", "text")))
    return name_mentions(texts, names)
