"""Validation and decoding of raw post records."""

from __future__ import annotations

from moodstream.sources.records import decode_post_payload

# Made-up raw records for the test, including malformed ones.
VALUES = [
    ('{"id":1,"created_at":"2026-03-04T10:11:12.000Z","lang":"en","text":"caf\\u00e9","user":{"id":5}}', None),
    ('{"id":"7","created_at":"2026-03-04T10:11:12.000Z","lang":"en","text":"x"}', "id"),
    ('[1,2]', "object"),
    ('{broken', "object"),
    ('{"id":2,"created_at":"2026-03-04 10:11:12","text":"y"}', "created_at"),
    ('{"id":3,"created_at":"2026-02-30T10:11:12.000Z"}', "created_at"),
    ('{"id":4,"created_at":"2026-03-04T10:11:12.000Z","lang":null,"text":5,"user":{"id":"9"}}', None),
    ('{"id":1.5,"created_at":"2026-03-04T10:11:12.000Z"}', "id"),
]


def test_reasons_and_members(spark):
    rows = [("t", 0, i, None, None, v.encode()) for i, (v, _) in enumerate(VALUES)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    out = {r["offset"]: r for r in decode_post_payload(df).collect()}
    for i, (_, expect) in enumerate(VALUES):
        reason = out[i]["reason"]
        if expect is None:
            assert reason is None, (i, reason)
        else:
            assert reason is not None and expect in reason.lower().replace("json object", "object"), (i, reason)
    assert out[0]["text"] == "café" and out[0]["user_id"] == 5 and out[0]["post_id"] == 1
    assert out[6]["lang"] is None and out[6]["text"] is None and out[6]["user_id"] is None
    assert out[2]["is_object"] is False and out[1]["is_object"] is True


def test_invalid_utf8_is_rejected(spark):
    df = spark.createDataFrame([("t", 0, 0, None, None, b'{"id":1,"text":"\xff"}')],
                               "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert decode_post_payload(df).first()["reason"] is not None


def test_only_a_single_object_is_accepted(spark):
    # Made-up values: an object alone, with white space, and with other text around it.
    good = '{"id":1,"created_at":"2026-03-04T10:11:12.000Z","text":"x"}'
    alone = [good, f" {good}\n"]
    others = ["", f"{good} trailing", good * 2, f"{good},{good}", f"{good}]", f"{good}}}", f"{good}],[{good}", f'{good}}},{{"x":{good}', f"x{good}", f"[{good}]"]
    rows = [("t", 0, i, None, None, v.encode()) for i, v in enumerate(alone + others)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    accepted = {r["offset"] for r in decode_post_payload(df).where("is_object").collect()}
    assert accepted == set(range(len(alone)))
