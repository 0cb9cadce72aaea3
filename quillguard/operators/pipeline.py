"""The text classifier as a ``pyspark.ml`` estimator and model.

``TextNormalizer`` is the normalisation step as a Transformer;
``NaiveBayesTextClassifier`` fits normalisation, TF-IDF and multinomial
Naive Bayes as one object that takes raw text, and its model adds
``probability`` and ``prediction`` to any DataFrame with a text column.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.sql import DataFrame

from quillguard.functions import text as T
from quillguard.operators.naive_bayes import NaiveBayesModel, fit_naive_bayes


class TextNormalizer(Transformer, HasInputCol, HasOutputCol):
    """Lower case, no ASCII punctuation, no digits, single spaces, trimmed."""

    @keyword_only
    def __init__(self, inputCol: str = "comment_text", outputCol: str = "normalized"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), T.text_normalize(self.getInputCol()))


class _TextParams(HasInputCol, HasLabelCol):
    keyCol = Param(Params._dummy(), "keyCol", "column that identifies rows uniquely (optional)",
                   typeConverter=TypeConverters.toString)


class NaiveBayesTextClassifier(Estimator, _TextParams):
    """Fit TF-IDF + multinomial Naive Bayes on raw text and a 0/1 label.

    Rows must be distinct (over all their columns): each row is one
    training document, keyed by a hash of the row.
    """

    @keyword_only
    def __init__(self, inputCol: str = "comment_text", labelCol: str = "label"):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol)

    def _fit(self, dataset: DataFrame) -> "NaiveBayesTextModel":
        model = fit_naive_bayes(dataset, text=self.getInputCol(), label=self.getLabelCol())
        return NaiveBayesTextModel(model, self.getInputCol())


class NaiveBayesTextModel(Model):
    """Adds ``z``, ``probability`` (of label 1) and ``prediction`` from raw text."""

    def __init__(self, model: NaiveBayesModel, input_col: str = "comment_text", key_col: str | None = None):
        super().__init__()
        self.model = model
        self.input_col = input_col
        self.key_col = key_col

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.model.score(dataset, self.input_col, key=self.key_col)

    def save_tables(self, path: str) -> None:
        self.model.save(path)

    @staticmethod
    def load_tables(spark, path: str, input_col: str = "comment_text") -> "NaiveBayesTextModel":
        return NaiveBayesTextModel(NaiveBayesModel.load(spark, path), input_col)
