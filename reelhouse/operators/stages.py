"""Reusable pipeline stages (``pyspark.ml`` transformers) for cleaning and lookups.

Each stage works alone (``stage.transform(df)``) or inside a ``Pipeline``.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param.shared import HasInputCols, Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import is_missing, split_tokens
from reelhouse.operators import modeling


class TrimStringColumns(Transformer, HasInputCols):
    """Pipeline stage stripping outer U+0020 spaces from string columns (all by default)."""

    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=inputCols)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols) if self.isSet(self.inputCols) else None
        return modeling.trim_strings(dataset, cols)


class BridgeLookup(Transformer):
    """Pipeline stage splitting a list column and looking each token up in a dimension.

    Output: distinct ``(key, token, id)``; tokens without a member keep a NULL id.
    """

    listCol = Param(Params._dummy(), "listCol", "list column", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "key column kept", TypeConverters.toString)
    valueCol = Param(Params._dummy(), "valueCol", "dimension value column", TypeConverters.toString)
    idCol = Param(Params._dummy(), "idCol", "dimension id column", TypeConverters.toString)

    def __init__(self, dimension: DataFrame, listCol: str, valueCol: str, idCol: str,
                 keyCol: str = "show_id"):
        super().__init__()
        self.dimension = dimension
        self._set(listCol=listCol, keyCol=keyCol, valueCol=valueCol, idCol=idCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key, value, ident = (self.getOrDefault(self.keyCol), self.getOrDefault(self.valueCol),
                             self.getOrDefault(self.idCol))
        tokens = (dataset.where(~is_missing(self.getOrDefault(self.listCol)))
                  .select(key, F.explode(split_tokens(self.getOrDefault(self.listCol))).alias("token"))
                  .distinct())
        dim = self.dimension.select(F.col(value).alias("token"), F.col(ident))
        return tokens.join(dim, "token", "left").select(key, "token", ident)

    @staticmethod
    def unmatched(looked_up: DataFrame, id_col: str) -> int:
        """Number of tokens that found no member (runs a job, so it is opt-in)."""
        return looked_up.where(F.col(id_col).isNull()).count()
