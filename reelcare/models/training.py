"""Shared utilities for supervised models: token features, model persistence and evaluation.

Each example is a row with ``tokens``, such as 'genre:Drama' or 'age:4', and a ``data_split``.
Each model has its own output subfolder, where ``model``, ``predictions`` and ``report`` are
published together so that the predictions and report always match the saved model.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer, IndexToString, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcare.sources.releases import Release
from reelcare.workspace import ScratchFolder, resolve_output_folder

logger = logging.getLogger(__name__)

IS_TRAIN = "data_split = 'train'"
IS_TEST = "data_split = 'test'"

# Optimizers make many passes, so task scheduling overhead would dominate with smaller partitions.
_EXAMPLES_PER_PARTITION = 10_000

# Number of feature hash buckets. No tokens are dropped, but rare ones may collide.
NUM_FEATURES = 1 << 20


def data_split(is_labelled: Column, is_held_out: Column) -> Column:
    """Assign each row to the 'unlabelled', 'test' or 'train' split."""
    split = F.when(is_labelled, F.when(is_held_out, "test").otherwise("train"))
    return split.otherwise("unlabelled").alias("data_split")


def feature_token(prefix: str, value: Column | str) -> Column:
    """Return a single-token array. Nulls also get a token, as missingness may be predictive."""
    return F.array(F.concat_ws(":", F.lit(prefix), value))


def feature_tokens(prefix: str, values: Column | str) -> Column:
    """Return one token per distinct non-null array element. A null array yields no tokens."""
    distinct_values = F.array_distinct(F.array_compact(F.ifnull(values, F.array())))
    return F.transform(
        distinct_values, lambda value: F.concat_ws(":", F.lit(prefix), value)
    )


def build_feature_hashing_stages(
    input_col: str, width: int = NUM_FEATURES
) -> list[Estimator | Transformer]:
    """Build stages that hash a token array into binary ``features``, for any vocabulary size.

    The vectorizer indexes only the hash buckets in use, so small datasets produce small models.
    """
    buckets_sql = (
        f"transform({input_col}, token -> string(pmod(xxhash64(token), {width})))"
    )
    return [
        SQLTransformer(statement=f"SELECT *, {buckets_sql} AS buckets FROM __THIS__"),
        CountVectorizer(
            inputCol="buckets", outputCol="features", binary=True, vocabSize=width
        ),
    ]


class ModelRun(ScratchFolder):
    """Context manager for training a model and publishing its predictions.

    The examples are materialized once and cleaned up when the ``with`` block exits. Results are
    published only if the block succeeds.
    """

    def __init__(
        self, name: str, examples_df: DataFrame, output_dir: str | None
    ) -> None:
        super().__init__(examples_df.sparkSession)
        self._name = name
        self._release = Release(
            self._spark, f"{resolve_output_folder(self._spark, output_dir)}/{name}"
        )
        self._examples = self.keep(examples_df)
        train_df = self._examples.filter(IS_TRAIN)
        self.training_count = train_df.count()
        self.training = train_df.coalesce(
            self.training_count // _EXAMPLES_PER_PARTITION + 1
        )

    def __exit__(self, *exc_info: object) -> None:
        try:
            self._release.__exit__(*exc_info)
        finally:
            super().__exit__(*exc_info)

    def penalty(self, num_examples: float) -> float:
        """Return an L2 penalty with the weight of ``num_examples`` examples at any dataset size."""
        return num_examples / max(self.training_count, 1)

    def score(
        self,
        labelled_df: DataFrame,
        stages: Sequence[Estimator | Transformer],
        fallback_sql: str,
    ) -> DataFrame:
        """Fit on rows with a ``label``, save the model, then reload it and score all examples.

        If the training set is empty, the saved model just adds the ``fallback_sql`` expression.
        """
        if self.training_count:
            stages = [*build_feature_hashing_stages("tokens"), *stages]
        else:
            stages = [
                SQLTransformer(statement=f"SELECT *, {fallback_sql} FROM __THIS__")
            ]
        model_path = self._release.new_path("model")
        Pipeline(stages=stages).fit(labelled_df).save(model_path)
        return PipelineModel.load(model_path).transform(self._examples)

    def classify(
        self, label: Column, classifier: Estimator, fallback_sql: str
    ) -> tuple[DataFrame, str | None]:
        """Run ``score`` on string labels; return rows with ``predicted`` and the majority class."""
        train_df = self.training.select("tokens", label.alias("name"))
        class_counts = train_df.groupBy("name").count().collect()
        classes = [
            name for name, _ in sorted(class_counts, key=lambda row: (-row[1], row[0]))
        ]
        labelled_df = train_df.withColumn(
            "label", F.array_position(F.lit(classes), F.col("name")) - 1
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=classes
        )
        scored_df = self.score(
            labelled_df,
            [classifier, label_decoder],
            f"string({fallback_sql}) AS predicted",
        )
        return scored_df, next(iter(classes), None)

    def store(self, predictions_df: DataFrame) -> DataFrame:
        """Save the predictions and return them."""
        return self._release.add("predictions", predictions_df)

    def report(self, predictions_df: DataFrame, **metrics: Column) -> None:
        """Compute, save and log evaluation metrics on the test set."""
        metric_cols = (metric.alias(name) for name, metric in metrics.items())
        summary_df = predictions_df.filter(IS_TEST).agg(
            F.expr("count(*) AS test_rows"), *metric_cols
        )
        report_df = self._release.add("report", summary_df)
        if logger.isEnabledFor(logging.INFO):
            logger.info("%s: %s", self._name, report_df.first().asDict())
