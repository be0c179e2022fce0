"""Repeated and empty series and text after the JSON, in made-up responses."""

import json

from workforce.sources.wages import flatten_wages


def response(*series):
    return json.dumps({"status": "REQUEST_SUCCEEDED", "Results": {"series": [
        {"seriesID": i, "data": [{"value": v} for v in values]} for i, values in series]}})


def test_wages_survive_empty_repeats_and_text_after_the_json_gives_none(spark):
    good = response(("A", ["1,000"]), ("B", ["5"]), ("A", []), ("B", ["7", "6"]))
    payloads = [good, good + " trailing", good + "}", good + "]", good + "," + good, "  " + good + "\n", None, good[:-5]]
    rows = spark.createDataFrame([(i, None, "2025", p) for i, p in enumerate(payloads)],
                                 "response_id long, requested_at timestamp, request_year string, payload string")
    got = {(r.response_id, r.series_id, r.wage) for r in flatten_wages(rows).collect()}
    assert got == {(i, s, w) for i in (0, 5) for s, w in (("A", 1000.0), ("B", 7.0))}
