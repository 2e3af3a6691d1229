"""JSON event loading tests. The notifications are synthetic and many are deliberately malformed."""

import json

from tests.helpers import (
    write_test_file,
    make_trips,
    collect_sorted_rows,
    read_vendor_ids,
)
from tripdock import MALFORMED_EVENT_LOG, load_json_events
from tripdock.cli import main

MALFORMED_EVENT_CASES = {
    '{"bucket": "b", "name": "x"': "not a complete JSON object",
    '{"bucket": "b", "name": "x"} and more': "not a complete JSON object",
    '{"bucket": "b", "name": "x"}, {}': "not a complete JSON object",
    "{'bucket': 'b', 'name': 'x'}": "not a complete JSON object",
    '[{"bucket": "b", "name": "x"}]': "not a complete JSON object",
    "null": "not a complete JSON object",
    '{"Bucket": "b", "name": "x"}': "no text member bucket",
    '{"bucket": "b", "name": 5}': "no text member name",
    '{"bucket": "b", "name": null}': "no text member name",
    '{"bucket": "b", "metadata": {"name": "x"}}': "no text member name",
}


def test_loads_valid_json_variants_and_logs_malformed_lines(
    spark, landing, target, tmp_path
):
    name = 'é "a"\n[1].parquet '
    write_test_file(landing / name, make_trips(1))
    event = {
        "size": 1e300,
        "name": name,
        "bucket": str(landing),
        "metadata": {"name": "other"},
    }
    lines = [
        json.dumps(event),
        json.dumps(event, ensure_ascii=False, sort_keys=True),
        "",
        *MALFORMED_EVENT_CASES,
    ]
    lines.append(json.dumps({**event, "name": "absent"}))
    uri = write_test_file(tmp_path / "events.json", "\n".join(lines))
    report = load_json_events(spark, uri, target, scheme="file")
    assert (read_vendor_ids(spark, target), report.failed_runs) == ([1, 1], 1)
    assert (
        dict(
            collect_sorted_rows(
                MALFORMED_EVENT_LOG.read(spark, target), "line", "reason"
            )
        )
        == MALFORMED_EVENT_CASES
    )


def test_cli_loads_and_streams_json_events(spark, landing, target, tmp_path, capsys):
    write_test_file(landing / "x", make_trips(1))
    write_test_file(
        tmp_path / "events/1",
        json.dumps({"bucket": str(landing), "name": "x"}) + "\ngarbage",
    )
    table_args = ["--table", target.name, "--location", target.location]
    event_args = [str(tmp_path / "events"), "--json", "--scheme", "file", *table_args]
    assert main(["load-events", *event_args]) == 0
    assert (
        main(["watch-events", *event_args, "--checkpoint", str(tmp_path / "progress")])
        == 0
    )
    assert read_vendor_ids(spark, target) == [1, 1]
    main(["refused", "--events", *table_args])
    assert capsys.readouterr().out.count("garbage") == 2
