"""Models over headline keywords with Spark ML: publisher classifier, topics, keyword vectors.

Features are the title keywords of each Silver row (see
:mod:`presslake.operators.keywords`); model fitting and scoring are Spark ML
estimators and transformers, so training data stays distributed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presslake.operators import keywords as K
from presslake.plans import inputs as I
from presslake.plans import storage as S

LABELS = K.DEFAULT_SOURCES
#: Columns that keywords are hashed into; every keyword counts, and memory doesn't grow with the vocabulary.
HASHED = 1 << 16
#: L1 penalties of the classifier to choose from.
PENALTIES = [0.1, 0.01, 0.003, 0.001]


def _keyword_rows(spark, data_dir):
    silver = I.silver_rows(spark, data_dir)
    stop = I.stop_words(spark, data_dir)
    return silver.select("line_id", "source", K.keyword_array(F.col("title"), stop).alias("words"),
                         F.col("title").isNotNull().alias("has_title"))


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED).transform(rows)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once, as training reads it many times."""
    path = S.run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fit_classifier(rows: DataFrame) -> CrossValidatorModel:
    """A multinomial logistic regression over ``features`` and ``label``.

    Its L1 penalty is the one with the best accuracy on rows left out of training: keywords that say something about the
    publisher count, and where none does the most frequent publisher is the answer.
    """
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, maxIter=30)
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy")
    grid = ParamGridBuilder().addGrid(model.regParam, PENALTIES).build()
    return CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=accuracy, numFolds=3, seed=3, parallelism=4).fit(rows)


def publisher_classifier(spark: SparkSession, data_dir: str, test_every: int = 5) -> DataFrame:
    """Predict the publisher of held-out headlines (``line_id % test_every == 0``) from their keywords, learned from the others."""
    rows = _keyword_rows(spark, data_dir).where(F.col("source").isin(list(LABELS)) & F.col("has_title"))
    label_index = F.array_position(F.array(*[F.lit(s) for s in LABELS]), F.col("source")).cast("double") - 1.0
    rows = _stored(_hashed(rows.withColumn("label", label_index)), "classifier-features")
    model = fit_classifier(rows.where(F.col("line_id") % test_every != 0).select("features", "label"))
    names = F.array(*[F.lit(s) for s in LABELS])
    return model.transform(rows.where(F.col("line_id") % test_every == 0)).select(
        "line_id", F.col("source").alias("label"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted"),
    )


def headline_topics(spark: SparkSession, data_dir: str, k: int = 8, max_iter: int = 20, seed: int = 7) -> DataFrame:
    """Latent topics over headline keywords (online LDA); each article's topic mixture and main topic."""
    rows = _keyword_rows(spark, data_dir).where(F.size("words") > 0)
    counted = _stored(_hashed(rows), "topic-features")
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", featuresCol="features")
    model = lda.fit(counted)
    mix = vector_to_array(F.col("topicDistribution"))
    return model.transform(counted).select(
        "line_id", "source", mix.alias("topics"),
        (F.array_position(mix, F.array_max(mix)) - 1).cast("int").alias("main_topic"),
    )


def keyword_embeddings(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """A unit vector for every keyword, from the keywords that share its titles.

    Each keyword has a fixed vector of ``size`` (at most 64) signs from its hash. A keyword's embedding adds up the
    signs of all keywords in its titles, itself included: a random projection of its row of co-occurrence counts.
    """
    rows = _keyword_rows(spark, data_dir).select("words")
    pairs = rows.select("words", F.explode("words").alias("word")).select("word", F.explode("words").alias("near"))
    counts = pairs.groupBy("word", "near").agg(F.count(F.lit(1)).alias("n")).withColumn("signs", F.xxhash64("near"))
    sums = F.array(*[F.sum(F.col("n") * (2 * F.getbit("signs", F.lit(d)) - 1)).cast("double") for d in range(size)])
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    return counts.groupBy("word").agg(sums.alias("v")).select(
        "word", F.transform("v", lambda x: x / F.greatest(length, F.lit(1.0))).alias("vector"))
