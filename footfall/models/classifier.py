"""Train, save and evaluate binary classifiers."""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

# Maps each feature column to its values in a prototypical negative and a prototypical positive example.
Features = Mapping[str, tuple[float, float]]


def train(
    examples: DataFrame,
    features: Features,
    label_col: str,
    model_path: str,
    reg_param: float,
) -> None:
    """Fit a logistic regression to the boolean `label_col` and save it.

    The two prototypes in `features` are added to the training set as a weak prior. Their effect is negligible
    on real data, but they give a sensible model when there are no examples yet or all have the same label.
    """
    is_positive = col("id") == 1
    prototype_cols = [
        when(is_positive, pos).otherwise(neg).alias(name)
        for name, (neg, pos) in features.items()
    ]
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        *prototype_cols, is_positive.alias(label_col)
    )
    augmented_df = examples.select(prior.columns).union(prior)
    training_df = augmented_df.select(
        _assemble_features(features), col(label_col).cast("double").alias("label")
    )
    LogisticRegression(regParam=reg_param, maxIter=50, tol=1e-4).fit(training_df).save(
        model_path
    )


def predict(
    df: DataFrame, features: Features, model_path: str, output_col: str
) -> DataFrame:
    """Score `df` with the saved model, adding the positive-class probability as `output_col`."""
    model = LogisticRegressionModel.load(model_path).setProbabilityCol("_probabilities")
    scored_df = model.transform(df.select("*", _assemble_features(features)))
    return scored_df.select(
        *df.columns, vector_to_array("_probabilities")[1].alias(output_col)
    )


def auc_report(scored_df: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Return `(score, auc, cases)` with the ROC AUC of each score column. `auc` is null unless both classes occur."""
    labelled_df = scored_df.filter(col(label_col).isNotNull())
    total_count, positive_count = labelled_df.agg(
        count("*"), count_if(label_col)
    ).first()
    numeric_df = labelled_df.select(
        [col(name).cast("double") for name in (label_col, *score_cols)]
    )

    def evaluate_score(score_col: str) -> Column:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=score_col, labelCol=label_col, numBins=0
        )
        auc = (
            evaluator.evaluate(numeric_df) if 0 < positive_count < total_count else None
        )
        return struct(
            lit(score_col), lit(auc).cast("double"), lit(total_count).cast("long")
        )

    report = scored_df.sparkSession.range(1, numPartitions=1).select(
        inline(array(*map(evaluate_score, score_cols)))
    )
    return report.toDF("score", "auc", "cases")


def _assemble_features(features: Features) -> Column:
    return array_to_vector(
        array(*[col(name).cast("double") for name in features])
    ).alias("features")
