"""Train and save a latent factor model, and compare its error with that of the base model."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from starfit.operators.effects import DEFAULT_LAM
from starfit.operators.factors import (
    FactorModel,
    FactorSettings,
    fit_factors,
    build_factor_lookup,
)
from starfit.plans.models import read_model, write_model
from starfit.sources.outputs import VersionedOutput, Version
from starfit.sources.schemas import RATING_COLUMNS

_VECTOR_TABLES = ("item_factors", "user_factors")


def train_factor_model(
    train: DataFrame,
    test: DataFrame,
    output_dir: str,
    lam: float = DEFAULT_LAM,
    settings: FactorSettings = FactorSettings(),
) -> Version:
    """Store the model under `folder/model`, then score `test` from there into `folder/predictions`.

    The predictions report `rmse_without` and `rmse_with` the vectors.
    """
    spark = train.sparkSession
    model = fit_factors(train, lam, settings)
    draft = VersionedOutput(spark, f"{output_dir}/model").draft()
    write_model(draft, model.base)
    draft.write_all(dict(zip(_VECTOR_TABLES, (model.items.table, model.users.table))))
    draft.facts["settings"] = asdict(settings)
    draft.commit()

    draft = VersionedOutput(spark, f"{output_dir}/predictions").draft()
    draft.write(
        "predictions",
        load_factor_model(spark, f"{output_dir}/model").score(
            test.select(*RATING_COLUMNS)
        ),
        rmse_without="sqrt(avg(pow(rating - base_pred, 2)))",
        rmse_with="sqrt(avg(pow(rating - pred, 2)))",
    )
    return draft.commit()


def load_factor_model(spark: SparkSession, model_dir: str) -> FactorModel:
    version = VersionedOutput(spark, model_dir).current()
    factor_lookups = [
        build_factor_lookup(version.table(name), version.n_rows(name))
        for name in _VECTOR_TABLES
    ]
    return FactorModel(read_model(version), *factor_lookups)
