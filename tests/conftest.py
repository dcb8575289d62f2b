import pytest

from lakeworks.operators.joins import BROADCAST_LIMIT_SETTING
from lakeworks.session import get_session
from tests.awkward_tables import build_edge_case_tables
from tests.support import (
    get_physical_plan,
    get_shuffle_row_counts,
    scale_dir,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            # Retry a failed task once, as a cluster would.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so run the tests in one far from UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), build_edge_case_tables())


@pytest.fixture(scope="session", params=["generated", "awkward"])
def data_dir(request):
    return (
        scale_dir("sf0.001")
        if request.param == "generated"
        else request.getfixturevalue("awkward_dir")
    )


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins so that small inputs exercise the code paths for large inputs."""
    settings(BROADCAST_LIMIT_SETTING, "1")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so that keys span several partitions even in small shuffles."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every write and checkpoint, since the final result's plan omits them."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_physical_plan(df.select("*")))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(with_plan_capture(original_write)))
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(original_checkpoint))
    return plans


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Capture the number of rows written by each shuffle, for every DataFrame the test checkpoints."""
    row_counts, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        row_counts.extend(get_shuffle_row_counts(df))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_record)
    return row_counts
