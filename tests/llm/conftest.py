import pytest

from logfold.llm.spread import BROADCAST_BYTES_SETTING
from logfold.operators.skew import HOT_KEY_ROWS_SETTING
from logfold.session import session_settings
from tests.llm.corpus import generate_documents_with_edge_cases, write_table


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_table(
        tmp_path_factory.mktemp("odd_corpus"), generate_documents_with_edge_cases()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_table(tmp_path_factory.mktemp("empty_corpus"), [])


@pytest.fixture(params=["stored_data", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Return a data directory, parametrized over the standard, edge-case and empty corpora."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcasts and lower the hot-key threshold so that small inputs use shuffle joins with salted keys."""
    settings = {
        BROADCAST_BYTES_SETTING: "-1",
        HOT_KEY_ROWS_SETTING: "4",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield
