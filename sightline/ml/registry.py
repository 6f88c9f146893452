"""Model registry: train models by type, and save and load them by name."""

from dataclasses import asdict, fields, is_dataclass, replace

from pyspark.sql import DataFrame

from sightline.ml.linear import Classifier, Regressor, train_classifier, train_regressor
from sightline.sources.store import StoredTable

MODEL_TYPES = {"logistic_reg": Classifier, "linear_reg": Regressor}


def _with_weights_table(
    model: Classifier | Regressor, weights_df: DataFrame | None
) -> Classifier | Regressor:
    return replace(model, weights=replace(model.weights, joined=weights_df))


def _dataclass_from_dict(cls: type, data: object) -> object:
    if not is_dataclass(cls):
        return data
    return cls(
        **{
            f.name: _dataclass_from_dict(f.type, data[f.name])
            for f in fields(cls)
            if f.name in data
        }
    )
