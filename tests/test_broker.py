"""Tests for topic streaming using Kafka connector rows and a file-based broker. The malformed bytes are synthetic."""

import pytest

from logfold.session import session_settings, shuffle_partitions
from logfold.sources.datasets import ARCHIVE, COMMITS, BROKER_RECORDS
from logfold.streaming.broker import (
    PRODUCED_RECORD_SCHEMA,
    KafkaBroker,
    broker_at,
    from_connector,
    to_connector,
)
from logfold.streaming.colors import run_color_history
from logfold.streaming.cut_over import hand_over_applications, run_cut_over
from logfold.streaming.intake import RecordIngestor
from logfold.streaming.runner import AVAILABLE_NOW, StreamOptions, open_log
from logfold.streaming.topics import run_between_topics
from tests.support import (
    START,
    at,
    deliver,
    create_dataframe,
    payment,
    collect_sorted_rows,
    write_data_dir,
)

CONNECTOR_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)
ONE_FILE_PER_BATCH = StreamOptions(max_files_per_batch=1)


@pytest.fixture
def run(spark, site):
    return lambda app, **kwargs: run_between_topics(
        spark, broker_at(str(site.root)), site["work"], [app], **kwargs
    )


def sent(site, topic, *columns):
    return collect_sorted_rows(
        site.log(f"out/{topic}", PRODUCED_RECORD_SCHEMA).select(*columns)
    )


def test_partition_is_ordered_by_offset_not_producer_timestamp(spark, site):
    rows = [
        (None, b"ann,red", "votes", 0, 0, at(seconds=9), None),
        (None, b"ann,blue", "votes", 0, 1, START, None),
    ]
    for row in rows:
        spark.createDataFrame([row], CONNECTOR_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(site["in"])
        ingestor = RecordIngestor(
            from_connector(open_log(spark, site["in"], CONNECTOR_SCHEMA)),
            site["bad"],
            site["intake"],
        )
        ingestor.start(AVAILABLE_NOW)
    run_color_history(spark, ingestor.rows, site["out"], site["checkpoint"])
    updates = site.log("out").orderBy("seq", "sub").select("color", "count").collect()
    assert updates == [("red", 1), ("red", 0), ("blue", 1)]


def test_record_id_is_read_from_last_matching_header(spark):
    header_lists = [
        [("record_id", b"1"), ("record_id", b"42"), ("trace", b"7")],
        [("record_id", b"\xff")],
        [],
        None,
    ]
    records_df = spark.createDataFrame(
        [(None, None, "t", 0, 0, START, headers) for headers in header_lists],
        CONNECTOR_SCHEMA,
    )
    assert [row.record_id for row in from_connector(records_df).collect()] == [
        42,
        None,
        None,
        None,
    ]


def test_updates_for_same_key_are_sent_in_order_by_one_task(spark):
    updates_df = create_dataframe(
        spark,
        [(b"k", bytes([n]), n) for n in reversed(range(50))],
        PRODUCED_RECORD_SCHEMA,
    ).repartition(5)
    assert to_connector(updates_df).collect() == [(b"k", bytes([n])) for n in range(50)]


def test_topics_are_read_from_earliest_offset_and_written_idempotently():
    broker = KafkaBroker("broker.example:9092", {"kafka.security.protocol": "SSL"})
    source_options = broker.source_options(
        "in", StreamOptions(max_records_per_batch=1000)
    )
    sink_options = broker.sink_options("out")
    assert (source_options["subscribe"], source_options["startingOffsets"]) == (
        "in",
        "earliest",
    )
    assert source_options["maxOffsetsPerTrigger"] == "1000"
    assert (
        source_options["kafka.security.protocol"]
        == sink_options["kafka.security.protocol"]
        == "SSL"
    )
    assert (
        sink_options["topic"],
        sink_options["kafka.acks"],
        sink_options["kafka.enable.idempotence"],
    ) == ("out", "all", "true")


@pytest.mark.parametrize(
    ("every_revision", "counts"), [(True, [1, 2, 3]), (False, [3])]
)
def test_single_application_runs_with_custom_topic_names(
    site, run, every_revision, counts
):
    site.deliver(
        [
            ("chat", 0, 0, START, None, b"GO go Go"),
            ("lines", 0, 0, START, None, b"other"),
        ],
        ARCHIVE.schema,
    )
    topic_names = {"lines": "chat", "words": "chat-counts"}
    client_settings = {"compression": "gzip"}
    run(
        "words",
        topic_names=topic_names,
        client_settings=client_settings,
        every_revision=every_revision,
    )
    assert sent(site, "chat-counts", "key", "value") == [
        (b"go", count.to_bytes(8, "big")) for count in counts
    ]
    assert list(site.root.glob("out/chat-counts/*/*.gz.parquet"))


def test_processes_old_files_and_excludes_duplicates_retries_and_malformed_records(
    site, run
):
    def make_record(offset, value, record_id=None):
        return ("transactions", offset % 2, offset, START, b"a", value, record_id)

    valid_record = make_record(0, payment(5).encode(), 7)
    undecodable_record = make_record(2, b"\xff", 8)
    site.deliver([valid_record, undecodable_record], BROKER_RECORDS.schema)
    run("balances")
    second_batch = [
        valid_record,
        undecodable_record,
        make_record(3, valid_record[5], 7),
        make_record(4, b"{"),
        make_record(5, payment(1).encode(), 8),
    ]
    deliver(site.root / "in", second_batch, BROKER_RECORDS.schema, dated=at(days=-8))
    run("balances")
    assert sent(site, "balances", "revision", "log_offset") == [(1, 0), (2, 5)]
    assert collect_sorted_rows(
        site.log("work/quarantine/undecodable", BROKER_RECORDS.schema)
    ) == [undecodable_record]
    assert collect_sorted_rows(
        site.log("work/quarantine/unreadable").select("seq.log_offset", "record_value")
    ) == [(4, "{")]


def test_rate_limited_enricher_loads_full_profile_backlog_first(site, run):
    def make_record(topic, day, value):
        return (topic, 0, day, at(days=day), b"ada", value)

    site.deliver(
        [make_record("purchases", day, b"Tea") for day in (0, 5, 6)], ARCHIVE.schema
    )
    for profiles in ([(1, b"old")], [(2, b"new"), (6, None)]):
        site.deliver(
            [make_record("profiles", *profile) for profile in profiles], ARCHIVE.schema
        )
    run("enricher", started_at=at(days=4).isoformat(), options=ONE_FILE_PER_BATCH)
    matched_value = b"Purchase=Tea,UserInfo=[new]"
    unmatched_value = b"Purchase=Tea,UserInfo=null"
    assert sent(site, "left", "log_offset", "value") == [
        (0, matched_value),
        (5, matched_value),
        (6, unmatched_value),
    ]
    assert sent(site, "inner", "log_offset") == [(0,), (5,)]


def test_running_enricher_picks_up_profile_updates(site, run):
    queries = run("enricher", options=StreamOptions("100 milliseconds"))
    try:
        for n in range(3):
            records = [
                (topic, 0, n, at(days=n), b"ada", b"%d" % n)
                for topic in ("profiles", "purchases")
            ]
            site.deliver(records, ARCHIVE.schema)
            for query in queries:
                query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    assert sent(site, "inner", "value") == [
        (b"Purchase=%d,UserInfo=[%d]" % (n, n),) for n in range(3)
    ]


def test_cutover_publishes_only_keys_updated_by_pending_records(spark, site):
    values_by_topic = {
        "lines": [b"a b", b"a", b"\xff"],
        "votes": [b"ann,red", b"ann,blue"],
        "transactions": [b"[", b"{"],
    }
    records = [
        (topic, 0, n, at(days=-n), b"k", value)
        for topic in values_by_topic
        for n, value in enumerate(values_by_topic[topic])
    ]
    commits = [
        (1, "words", "lines", 0, 1),
        (2, "colors", "votes", 0, 1),
        (3, "balances", "transactions", 0, 1),
    ]
    data_dir = write_data_dir(site.root / "data", {ARCHIVE: records, COMMITS: commits})
    hand_over_applications(spark, data_dir, site["handover"])
    site.deliver(records, ARCHIVE.schema)
    site.application(run_cut_over, "in", "handover", "out", "quarantine")()
    assert collect_sorted_rows(site.log("handover/totals")) == [
        ("colors", "red", 1),
        ("words", "a", 1),
        ("words", "b", 1),
    ]
    assert collect_sorted_rows(site.log("out")) == [
        ("colors", "blue", 1),
        ("colors", "red", 0),
        ("words", "a", 2),
    ]
    assert collect_sorted_rows(
        site.log("handover/quarantine").select("record_value")
    ) == [("[",)]
    assert collect_sorted_rows(
        site.log("quarantine/unreadable").select("record_value")
    ) == [("{",)]
    assert collect_sorted_rows(
        site.log("quarantine/undecodable").select("value_bytes")
    ) == [(b"\xff",)]


def test_state_partitions_are_capped_unless_explicitly_configured(spark, site, run):
    partition_cap = max(32, 2 * spark.sparkContext.defaultParallelism)
    shuffle_partition_counts = set()
    options = StreamOptions(
        after_commit=lambda _, batch_df, __: shuffle_partition_counts.add(
            shuffle_partitions(batch_df.sparkSession)
        )
    )

    def get_state_partition_counts(queries):
        return {
            op.numShufflePartitions
            for query in queries
            for op in query.lastProgress.stateOperators
        }

    records = [
        ("lines", 0, 0, START, None, b"go go", None),
        ("votes", 0, 0, START, None, b"ann,red", None),
    ]
    site.deliver(records, BROKER_RECORDS.schema)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": str(partition_cap + 8)}
    ):
        assert get_state_partition_counts(
            run("words", every_revision=False, options=options)
        ) == {partition_cap}
        with session_settings(spark, {"spark.logfold.statePartitions": "3"}):
            assert get_state_partition_counts(
                run("colors", every_revision=False, options=options)
            ) == {3}
    assert shuffle_partition_counts == {partition_cap + 8}
    assert sent(site, "words", "key", "value") == [(b"go", (2).to_bytes(8))]
    assert sent(site, "colors", "key", "value") == [(b"red", (1).to_bytes(8))]
