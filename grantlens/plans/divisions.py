"""Research divisions suggested for project rows that name no research field.

A naive Bayes model learns from the words of the rows that name a division. Words of one text are
not independent, so their evidence is weighed down by a strength. The strength is the one that
hits most often on held-out titles; at strength 0 every row gets the most frequent division, so
suggestions are no worse than that.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantlens.functions.lists import is_level
from grantlens.sources.workspace import shared_root

WORD_BUCKETS = 1 << 14
STRENGTHS = (0.0, 0.01, 0.03, 0.1, 0.3, 1.0)
# One title in this many is held out to choose the strength.
HELD_OUT = 4


def _word_counts(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashed word counts of title and abstract in ``counts``."""
    text = rows.withColumn("_text", F.concat_ws(" ", "title", "abstract"))
    words = RegexTokenizer(inputCol="_text", outputCol="_words", pattern=r"[^\p{L}\p{N}]+").transform(text)
    return HashingTF(numFeatures=WORD_BUCKETS, inputCol="_words", outputCol="counts").transform(words).drop("_text", "_words")


class _Model:
    def __init__(self, labelled: DataFrame):
        rows = labelled.withColumn("division", F.explode("divisions"))
        index = StringIndexer(inputCol="division", outputCol="label").fit(rows)
        self.divisions = index.labels
        self.bayes = NaiveBayes(featuresCol="counts", labelCol="label").fit(index.transform(rows))

    def evidence(self, rows: DataFrame) -> DataFrame:
        return self.bayes.transform(rows).withColumn("evidence", vector_to_array("rawPrediction"))

    def suggestion(self, strength: float) -> Column:
        """division and confidence from the column ``evidence``."""
        prior = F.array(*[F.lit(float(x)) for x in self.bayes.pi.toArray()])
        scores = F.zip_with("evidence", prior, lambda e, p: p + strength * (e - p))
        best = F.array_max(scores)
        total = F.aggregate(F.transform(scores, lambda s: F.exp(s - best)), F.lit(0.0), lambda a, b: a + b)
        names = F.array(*[F.lit(x) for x in self.divisions])
        place = F.array_position(scores, best).cast("int")
        return F.struct(F.element_at(names, place).alias("division"), (1 / total).alias("confidence"))


def suggest_divisions(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Suggestions (row_id, division, confidence) and how often each strength hit when held out.

    The second table has strength, rows and hit_rate; its row of strength 0 is the hit rate of the
    most frequent division. Both are empty when no row names a division.
    """
    spark = p.sparkSession
    shared_root(spark)
    rows = p.select(
        "row_id", "title", "abstract", "fields",
        F.array_distinct(F.filter("fields", lambda label: is_level(label, 2))).alias("divisions"),
    )
    labelled = _word_counts(rows.where(F.size("divisions") > 0)).checkpoint()
    report_schema = "strength double, rows bigint, hit_rate double"
    if labelled.isEmpty():
        none = spark.createDataFrame([], "row_id bigint, division string, confidence double")
        return none, spark.createDataFrame([], report_schema)

    held = F.pmod(F.xxhash64("title"), F.lit(HELD_OUT)) == 0
    learn, test = labelled.where(~held), labelled.where(held)
    results = [(0.0, 0, None)]
    if not learn.isEmpty():
        trial = _Model(learn)
        hit = lambda s: F.array_contains("divisions", trial.suggestion(s)["division"]).cast("int")
        found = trial.evidence(test).agg(
            F.count(F.lit(1)).alias("rows"), *[F.avg(hit(s)).alias(f"s{k}") for k, s in enumerate(STRENGTHS)]
        ).first()
        results = [(s, found["rows"], found[f"s{k}"]) for k, s in enumerate(STRENGTHS)]
    strength = max(results, key=lambda r: r[2] or 0.0)[0]

    final = _Model(labelled)
    text = F.concat_ws("", "title", "abstract")
    unnamed = rows.where(F.col("fields").isNull() & text.rlike(r"\S"))
    suggested = final.evidence(_word_counts(unnamed)).select("row_id", final.suggestion(strength).alias("s"))
    return suggested.select("row_id", "s.*"), spark.createDataFrame(results, report_schema)
