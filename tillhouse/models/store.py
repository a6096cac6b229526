"""Persist trained models in the warehouse so that new data can be scored without retraining."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tillhouse.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Atomically publish the model under ``name``. Readers see the previous version until the write completes."""
    warehouse.publish_files(name, model.save)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    paths = warehouse.paths(name)
    if not paths:
        raise LookupError(f"there is no model {name} in {warehouse.root}")
    return PipelineModel.load(paths[0])
