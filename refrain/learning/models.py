"""Versioned model persistence, with one numbered subfolder per saved model."""

from typing import Protocol, Self

from pyspark.ml import PipelineModel

from refrain.storage import Folder

_VERSION_PREFIX = "version-"


class PersistableModel(Protocol):
    """Protocol for models that implement the Spark ML save/load interface."""

    def save(self, path: str) -> None: ...

    @classmethod
    def load(cls, path: str) -> Self: ...


def save_model(model: PersistableModel, folder: Folder) -> None:
    """Save the model as the next version in the folder, preserving earlier versions."""
    versions = folder.names(_VERSION_PREFIX)
    next_version = (
        int(versions[-1].removeprefix(_VERSION_PREFIX)) + 1 if versions else 1
    )
    with folder.building(f"{_VERSION_PREFIX}{next_version:06d}") as version_folder:
        model.save(version_folder.path)


def load_model[Kind: PersistableModel](
    folder: Folder, model_class: type[Kind] = PipelineModel
) -> Kind:
    """Load the latest model version from the folder."""
    versions = folder.names(_VERSION_PREFIX)
    if not versions:
        raise FileNotFoundError(f"no model has been saved in {folder.path}")
    return model_class.load((folder / versions[-1]).path)
