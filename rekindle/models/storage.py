"""Model persistence. Retraining publishes a new version, and earlier versions are retained for rollback."""

from pyspark.ml.util import MLReadable, MLWritable

from rekindle.sources.folders import Folder


def save_model(model: MLWritable, folder: Folder) -> None:
    """Save ``model`` as the current version in ``folder``."""
    with folder.replacing("model") as staging:
        model.save(staging.path)


def load_model[Model: MLReadable](model_class: type[Model], folder: Folder) -> Model:
    """Load the current model from ``folder``."""
    return model_class.load((folder / "model").path)
