"""Learned models over postings, trained and applied with Spark ML.

Both models read text through hashed token counts, so the feature space is
fixed in size whatever the vocabulary, and training is a distributed pass
(or a few) over the rows; no row set is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_FEATURES = 1 << 16
GROUP_FEATURES = 1 << 12
TOKEN_PATTERN = r"[^\p{L}\p{N}+#]+"


def _text_stages(text_col: str) -> list:
    return [
        RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN, toLowercase=True, minTokenLength=1),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=TEXT_FEATURES),
    ]


def fit_salary_model(priced: DataFrame) -> PipelineModel:
    """Regress log salary on hashed title and skill tokens, location and specialty.

    ``priced`` has ``title``, ``skills``, ``loc_en``, ``specialty`` and ``salary_mid`` > 0.
    """
    df = priced.withColumn("_text", F.concat_ws(" ", "title", "skills")).withColumn("_y", F.log1p("salary_mid"))
    stages = _text_stages("_text") + [
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=2),
        FeatureHasher(inputCols=["loc_en", "specialty"], outputCol="_groups", numFeatures=GROUP_FEATURES),
        VectorAssembler(inputCols=["_tfidf", "_groups"], outputCol="_x"),
        LinearRegression(featuresCol="_x", labelCol="_y", predictionCol="_log_pred", regParam=0.1, elasticNetParam=0.0, maxIter=50),
    ]
    return Pipeline(stages=stages).fit(df)


def predict_salary(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("_text", F.concat_ws(" ", "title", "skills")))
    return scored.withColumn("predicted_mid", F.expm1("_log_pred"))


def fit_specialty_model(labelled: DataFrame) -> PipelineModel:
    """Multinomial naive Bayes from hashed title and skill tokens to the rule label."""
    df = labelled.withColumn("_text", F.concat_ws(" ", "title", "skills"))
    indexer = StringIndexer(inputCol="specialty", outputCol="_label", handleInvalid="skip").fit(df)
    stages = [indexer, *_text_stages("_text"),
              NaiveBayes(featuresCol="_tf", labelCol="_label", predictionCol="_pred", probabilityCol="_prob", smoothing=1.0),
              IndexToString(inputCol="_pred", outputCol="predicted_specialty", labels=indexer.labels)]
    return Pipeline(stages=stages).fit(df)


def predict_specialty(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply a fitted specialty model to unlabelled rows (its label indexer is not needed)."""
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(rows.withColumn("_text", F.concat_ws(" ", "title", "skills")))
    return scored.withColumn("probability", F.array_max(vector_to_array("_prob")))
