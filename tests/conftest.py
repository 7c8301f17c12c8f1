from __future__ import annotations

import pytest

from postlake.session import build_session
from tests.awkward import write_edge_case_dataset
from tests.support import get_dataset_path, write_dataset

# The tests run thousands of tiny jobs, too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
# Without Hadoop's native library, the default manager spawns several processes for each rename.
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILE_MANAGER,
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a zone with daylight saving time to expose unintended time zone conversions.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Map each test dataset name to its directory."""
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    return {
        "sf0.01": get_dataset_path("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request, folders) -> str:
    """Parametrize a test over the shared dataset and the edge-case dataset."""
    return folders[request.param]
