import json
import os
from functools import partial
from pathlib import Path

import pytest

from logfold.operators.skew import HOT_KEY_ROWS_SETTING
from logfold.session import build_session, session_settings
from tests.awkward import generate_edge_case_tables
from tests.support import AppWorkspace, write_data_dir

_BULKY_EVENTS = (
    *(
        f"SparkListener{name}"
        for name in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a daylight-saving time zone, which must not affect any result."""
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Disable the optimizing JIT compiler: its overhead outweighs the benefit for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_BULKY_EVENTS),
    }
    session = build_session("logfold tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture
def site(spark, tmp_path):
    return AppWorkspace(spark, tmp_path)


@pytest.fixture
def task_total(spark):
    """Return a function that runs an action and sums a metric across its tasks, using the Spark event log."""
    (event_log,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "*.inprogress"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def sum_task_metric(metric_name, action):
        listener_bus.waitUntilEmpty()
        with event_log.open() as events:
            events.seek(0, os.SEEK_END)
            action()
            listener_bus.waitUntilEmpty()
            stages = [
                json.loads(line)
                for line in events
                if line.startswith('{"Event":"SparkListenerStageCompleted"')
            ]
        metrics = (
            metric for stage in stages for metric in stage["Stage Info"]["Accumulables"]
        )
        return sum(
            int(metric["Value"])
            for metric in metrics
            if metric["Name"] == f"internal.metrics.{metric_name}"
        )

    return sum_task_metric


@pytest.fixture
def records_read(task_total):
    """Return a function that runs an action and counts the records it read from files."""
    return partial(task_total, "input.recordsRead")


@pytest.fixture
def split_early(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "4"}):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})
