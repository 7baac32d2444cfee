"""Check that task functions can be deserialized on an executor without this package installed."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

from proofsheet.operators import components
from proofsheet.sources import decoding


@pytest.mark.parametrize(
    "helper", [decoding._decode_batches, components._merge_batches]
)
def test_task_function_unpickles_without_package_installed(helper):
    loader_script = "import pickle, sys; sys.modules['proofsheet'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(helper),
        check=True,
        timeout=120,
    )
