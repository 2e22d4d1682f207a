"""Predicting a question's difficulty from its acceptance rate, flags and tags.

Training and scoring run on Spark ML: tag ids are hashed into a sparse vector, so
no vocabulary is gathered or cut, and joined with the numeric features and with
bands of the acceptance rate; a multinomial logistic regression is fit on the
training questions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, HashingTF, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["Easy", "Medium", "Hard"]
# Slots that tag ids are hashed into, for each tag in use; ids that share one count as the same tag.
SLOTS_PER_TAG = 16


def examples(latest: DataFrame) -> DataFrame:
    """Latest listings with a known difficulty, as features and label."""
    df = latest.filter(F.col("difficulty").isin(LABELS))
    return df.select(
        "question_id",
        F.col("difficulty").alias("actual"),
        F.col("ac_rate").cast("double").alias("ac_rate"),
        *(F.col(c).cast("double").alias(c) for c in ("paid_only", "has_solution", "has_video_solution")),
        F.array_distinct(F.filter(F.coalesce(F.col("topic_tags.id"), F.array()), lambda t: t.isNotNull() & (t != ""))).alias("tag_ids"),
    )


def tag_slots(data: DataFrame) -> int:
    """A power of two that grows with the number of distinct tags."""
    tags = data.select(F.explode("tag_ids").alias("id")).agg(F.approx_count_distinct("id")).first()[0]
    return 1 << max(10, (SLOTS_PER_TAG * tags - 1).bit_length())


def train_and_score(data: DataFrame, is_test) -> DataFrame:
    """Fit on rows where ``is_test`` is false; predict the others: question_id, actual, predicted."""
    train, test = data.filter(~is_test), data.filter(is_test)
    label = StringIndexer(inputCol="actual", outputCol="label", stringOrderType="alphabetAsc")
    tags = HashingTF(inputCol="tag_ids", outputCol="tag_vec", binary=True, numFeatures=tag_slots(train))
    band = Bucketizer(inputCol="ac_rate", outputCol="band", splits=[-float("inf"), *range(5, 100, 5), float("inf")], handleInvalid="keep")
    bands = OneHotEncoder(inputCol="band", outputCol="bands", handleInvalid="keep")
    features = VectorAssembler(
        inputCols=["ac_rate", "paid_only", "has_solution", "has_video_solution", "bands", "tag_vec"], outputCol="features"
    )
    regression = LogisticRegression(labelCol="label", featuresCol="features", family="multinomial", regParam=0.001, maxIter=100)
    model = Pipeline(stages=[label, tags, band, bands, features, regression]).fit(train)
    scored = model.transform(test)
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
    return names.transform(scored).select("question_id", "actual", "predicted")
