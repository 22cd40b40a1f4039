"""Saving and loading fitted pipelines."""

from pyspark.ml import PipelineModel


def save_model(model: PipelineModel, path: str, replace: bool = False) -> None:
    """Store a fitted pipeline at ``path``; with ``replace=True`` a model already there is replaced."""
    writer = model.write()
    if replace:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str) -> PipelineModel:
    """Load a pipeline stored by :func:`save_model`."""
    return PipelineModel.load(path)
