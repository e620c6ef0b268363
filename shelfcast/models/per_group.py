"""Train a separate model for each value of a column, such as one per department."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.concurrency import map_concurrently
from shelfcast.config import ModelColumns
from shelfcast.models.base import PREDICTION, FittedModel, Regressor
from shelfcast.sources.files import join_path
from shelfcast.sources.small_tables import collect_small

MAX_GROUPS = 1_000


class PerGroupRegressor(Regressor):
    """Fits ``regressor`` separately for each group, treating null as its own group.

    Each fit runs as a separate distributed job, so heavily skewed groups are supported. Partition
    the stored data by ``group_column`` so that each fit reads only its own files. To avoid scanning
    the training data for distinct groups, pass a smaller table containing all of them as
    ``listed_in``.
    """

    def __init__(
        self,
        regressor: Regressor,
        group_column: str,
        *,
        listed_in: DataFrame | None = None,
    ) -> None:
        self._regressor = regressor
        self._group_column = group_column
        self._listed_in = listed_in
        self.params = regressor.params

    @property
    def name(self) -> str:
        return f"{self._regressor.name} per {self._group_column}"

    def fit(self, train: DataFrame, columns: ModelColumns) -> PerGroupModel:
        group_key = _group_key(self._group_column)
        groups_df = train if self._listed_in is None else self._listed_in
        groups = collect_small(
            groups_df.select(group_key).distinct(), MAX_GROUPS, "groups to model"
        )
        group_names = [name for (name,) in groups]

        def fit_group(name: str | None) -> FittedModel | None:
            group_train = train.filter(group_key.eqNullSafe(name))
            if groups_df is not train and group_train.isEmpty():
                return None
            return self._regressor.fit(group_train, columns)

        fitted = zip(
            group_names, map_concurrently(train.sparkSession, fit_group, group_names)
        )
        models = {name: model for name, model in fitted if model is not None}
        return PerGroupModel(self._group_column, models)


@dataclass(frozen=True)
class PerGroupModel(FittedModel):
    """Scores each row with its group's model. Groups unseen in training get a null prediction."""

    group_column: str
    models: dict[str | None, FittedModel]

    def predict(self, df: DataFrame) -> DataFrame:
        group_key = _group_key(self.group_column)
        scored_dfs, has_model = [], lit(False)
        for name, model in self.models.items():
            scored_dfs.append(model.predict(df.filter(group_key.eqNullSafe(name))))
            has_model |= group_key.eqNullSafe(name)
        unseen_df = df.filter(~has_model).withColumn(
            PREDICTION, lit(None).cast("double")
        )
        return reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            scored_dfs,
            unseen_df,
        )

    def write_parts(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        for index, model in enumerate(self.models.values()):
            model.save(spark, join_path(folder, f"group-{index}"))
        return {"group_column": self.group_column, "groups": list(self.models)}

    @classmethod
    def read_parts(
        cls, spark: SparkSession, folder: str, content: dict
    ) -> PerGroupModel:
        models = {
            name: FittedModel.load(spark, join_path(folder, f"group-{index}"))
            for index, name in enumerate(content["groups"])
        }
        return cls(content["group_column"], models)


def _group_key(column: str) -> Column:
    return col(column).cast("string")
