"""Test-then-train evaluation with MLlib: each block is predicted by a model fitted
only on the blocks before it.

Rows are ordered by (observed_at, unit_id) and cut into ``n_blocks`` blocks of
consecutive positions. Nothing a model sees comes from later rows: missing numbers
and booleans become a constant sentinel, and categories become indicators over the
levels of the earlier blocks, with one more for missing and new values. Training
rows are laid out by their own ids, because the trees sample candidate splits by
partition. Changing later rows therefore never changes an earlier prediction.
Block 0 gets no prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Feature, features_from_catalog
from ..functions.columns import nan_to_null
from ..operators.sequence import with_sequence
from ..sinks.stage import stage
from ..sources.tables import LABEL, read_named

MISSING = -1.0
#: Training rows of one partition.
PARTITION_ROWS = 50_000


def model_columns(df: DataFrame, features: list[Feature]) -> tuple[DataFrame, list[str], list[str]]:
    """Add model inputs, and return the names of the numeric and of the categorical ones.

    Numbers and booleans get a sentinel for gaps; NaN counts as missing.
    """
    numbers = [f.name for f in features if f.kind != "categorical"]
    categories = [f.name for f in features if f.kind == "categorical"]
    inputs = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(f"_x_{c}") for c in numbers]
    inputs += [F.col(c).alias(f"_x_{c}") for c in categories]
    return nan_to_null(df).select("*", *inputs), [f"_x_{c}" for c in numbers], [f"_x_{c}" for c in categories]


def input_stages(numbers: list[str], categories: list[str]) -> list:
    """Pipeline stages that put all model inputs in the vector ``_v``."""
    if not categories:
        return [VectorAssembler(inputCols=numbers, outputCol="_v")]
    levels, indicators = [f"{c}_level" for c in categories], [f"{c}_indicators" for c in categories]
    return [StringIndexer(inputCols=categories, outputCols=levels, handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=levels, outputCols=indicators, dropLast=False),
            VectorAssembler(inputCols=[*numbers, *indicators], outputCol="_v")]


def default_estimator():
    return DecisionTreeClassifier(maxDepth=6, maxBins=32, seed=42)


def prequential_predict(truth: DataFrame, features: list[Feature], n_blocks: int = 20, estimator=None,
                        label: str = LABEL) -> DataFrame:
    """unit_id, block, actual, predicted for every row; block 0 is not predicted."""
    ordered = with_sequence(truth, [], ["observed_at", "unit_id"], "_pos")
    n = ordered.count()
    ordered = ordered.withColumn("block", F.floor(F.lit(n_blocks) * F.col("_pos") / F.lit(max(n, 1))).cast("long"))
    data, numbers, categories = model_columns(ordered, features)
    data = stage(data.select("unit_id", "block", label, *numbers, *categories), "prequential_input", partition_by=["block"])
    data = data.withColumn("block", F.col("block").cast("long"))
    est = estimator or default_estimator()
    out = data.where(F.col("block") == 0).select("unit_id", "block", F.col(label).alias("actual"),
                                                 F.lit(None).cast("string").alias("predicted"))
    for k in range(1, n_blocks):
        partitions = n * k // n_blocks // PARTITION_ROWS + 1
        train = (data.where(F.col("block") < k).repartition(partitions, "unit_id").sortWithinPartitions("unit_id")
                 .persist())
        indexer = StringIndexer(inputCol=label, outputCol="_y", handleInvalid="skip", stringOrderType="alphabetAsc").fit(train)
        pipe = Pipeline(stages=[*input_stages(numbers, categories),
                                est.copy().setFeaturesCol("_v").setLabelCol("_y").setPredictionCol("_p")])
        model = pipe.fit(indexer.transform(train))
        train.unpersist()
        back = IndexToString(inputCol="_p", outputCol="predicted", labels=indexer.labelsArray[0])
        pred = back.transform(model.transform(data.where(F.col("block") == k)))
        out = out.unionByName(pred.select("unit_id", "block", F.col(label).alias("actual"), "predicted"))
    return out


def prequential_predict_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-then-train predictions of the defect class over 20 blocks of unit_truth."""
    truth = read_named(spark, base_dir, "unit_truth")
    feats = features_from_catalog(read_named(spark, base_dir, "measure_catalog"))
    return stage(prequential_predict(truth, feats), "prequential_predictions")
