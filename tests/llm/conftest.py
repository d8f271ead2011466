"""Check in every test in this package that task closures can be unpickled without spendlens installed on executors."""

import io
import pickle

import pytest
from pyspark.serializers import CloudPickleSerializer


class _LibraryFreeUnpickler(pickle.Unpickler):
    def find_class(self, module: str, name: str):
        assert not module.startswith(
            "spendlens"
        ), f"tasks would have to import {module}.{name}"
        # Broadcast variables can only be resolved on a worker, so use the broadcast ID as a placeholder.
        return (
            int
            if module == "pyspark.core.broadcast"
            else super().find_class(module, name)
        )


@pytest.fixture(scope="package", autouse=True)
def self_contained_tasks():
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_verify(serializer, value) -> bytes:
        data = original_dumps(serializer, value)
        _LibraryFreeUnpickler(io.BytesIO(data)).load()
        return data

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_verify)
        yield
