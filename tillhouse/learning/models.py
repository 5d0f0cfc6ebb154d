"""Save and load MLlib models in the warehouse. A new version becomes current only once it is fully written."""

from pyspark.ml import PipelineModel

from tillhouse.sources.folders import Journal
from tillhouse.sources.warehouse import Warehouse


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save the model as the latest version of ``name``. Previous versions are retained."""
    model_dir = warehouse.folder / "models" / name
    version_dir = model_dir.new_child("model")
    model.save(version_dir.path)
    versions = Journal(model_dir / "versions")
    versions.add(
        versions.latest_number() + 1, {"folder": version_dir.path.rpartition("/")[2]}
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel | None:
    """Load the latest version of the named model, or return ``None`` if no version has been saved."""
    model_dir = warehouse.folder / "models" / name
    versions = Journal(model_dir / "versions")
    latest_version = versions.read(versions.latest_number())
    return (
        PipelineModel.load((model_dir / latest_version["folder"]).path)
        if latest_version
        else None
    )
