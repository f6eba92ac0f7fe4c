"""What counts as a usable JSON payload, on made-up payloads."""

from __future__ import annotations

import pytest

from pairlens.functions.payloads import payload_reason


@pytest.mark.parametrize(("payload", "reason"), [
    ('{"a": 1}', None),
    (' {"a": [1, 2]} ', None),
    ('{"a": 1} extra', "invalid_json"),
    ('{"a": 1}{"b": 2}', "invalid_json"),
    ('{"a": 1}, {"b": 2}', "invalid_json"),
    ('{"a": 1}]', "invalid_json"),
    ("", "invalid_json"),
    ("null", "wrong_shape"),
    ("[1]", "wrong_shape"),
    (None, "null"),
])
def test_payload_reason(spark, payload, reason):
    rows = spark.createDataFrame([(payload,)], "payload string")
    assert rows.select(payload_reason("payload", "OBJECT")).first()[0] == reason
