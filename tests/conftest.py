import tempfile

import pytest

from tableshift.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tableshift-test-")
    s = build_session("local[4]", shuffle_partitions=4,
                      config={"spark.sql.warehouse.dir": f"{scratch}/warehouse"})
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield s
