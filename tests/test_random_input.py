"""Seeded fuzz tests comparing decoding and feature extraction with Python's json and re modules.

All malformed input is synthetic.
"""

import json
import random
import re

from signalyard import schemas
from signalyard.operators.event_features import extract_features
from signalyard.operators.intake import decode_http, intake_events
from tests.builders import make_df, make_requests


class RawJsonNumber(str):
    """A JSON number preserved as its source text."""


def refuse(constant):
    raise ValueError(constant)


def parse_strict_json(text):
    try:
        document = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=refuse,
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def scalar_to_string(value):
    return (
        json.dumps(value)
        if isinstance(value, bool)
        else value if isinstance(value, str) else None
    )


def random_payload(rng):
    values = [
        '"x"',
        '""',
        r'"a\"1.0\\"',
        '"é"',
        "1.50",
        "-0",
        "7",
        "2E3",
        "true",
        "false",
        "null",
        "[1,{}]",
        "{}",
    ]
    values += [
        '{"name":"n"}',
        '{"name":0.10}',
        '{"name":"a","name":null}',
        '{"name":{"k":1,"k":2}}',
    ]
    field_names = [
        "timestamp",
        "trace_id",
        "service",
        "body",
        "is_anomalous",
        "attributes",
        "other",
    ]
    text = (
        "{"
        + ",".join(
            f'"{name}":{rng.choice(values)}' for name in rng.choices(field_names, k=4)
        )
        + "}"
    )
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *'{}[]",:\\\n 1.'])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_decoding_fuzzed_payloads_matches_strict_json_parser(spark):
    rng = random.Random(5)
    payloads = [random_payload(rng) for _ in range(20_000)]
    columns = (
        "timestamp_text",
        "trace_id",
        "nested_service_name",
        "body",
        "preflagged",
    )
    decoded_df = decode_http(
        make_df(spark, schemas.HTTP_EVENTS, make_requests(*payloads))
    ).orderBy("request_id")

    def build_expected_row(payload):
        document = parse_strict_json(payload)
        if document is None:
            return (None,) * len(columns)
        service = document.get("service")
        body = document.get("body")
        return (
            scalar_to_string(document.get("timestamp")),
            scalar_to_string(document.get("trace_id")),
            (
                scalar_to_string(service.get("name"))
                if isinstance(service, dict)
                else None
            ),
            body if type(body) is str else None,
            document.get("is_anomalous") is True,
        )

    rows = map(tuple, decoded_df.select(*columns).collect())
    assert [
        (payload, row)
        for payload, row in zip(payloads, rows, strict=True)
        if row != build_expected_row(payload)
    ] == []


def test_linear_time_regex_captures_match_reference_patterns(spark):
    rng = random.Random(6)
    tokens = [
        "1",
        "23",
        ".",
        " ",
        "\n",
        "ms",
        "MILLISECONDS",
        "a",
        "Ab",
        "Error",
        "Fault",
        "Exception",
        "é",
        "#",
        ":",
    ]
    tokens += ["waite", "waited 4", "for connection", "from pool", "retry", "attempt"]
    bodies = [
        "full gc panic " + "".join(rng.choices(tokens, k=9)) for _ in range(20_000)
    ]
    http_df = make_df(
        spark, schemas.HTTP_EVENTS, make_requests(*({"body": body} for body in bodies))
    )
    features_df = extract_features(
        intake_events(http_df, make_df(spark, schemas.OTLP_EXPORTS, []))
    ).orderBy("request_id")

    def extract_first_group(pattern, body, default="0"):
        match = re.search(pattern, body, re.ASCII)
        return match[1] if match else default

    wait_pattern = r"(?i)waited?\s*(\d+\.?\d*)\s*(?:ms|milliseconds)?\s*(?:for\s*connection|from\s*pool)"
    assert features_df.select(
        "gc_pause_ms", "exception_type", "connection_wait_ms", "retry_attempt"
    ).collect() == [
        (
            float(extract_first_group(r"(?i)(\d+\.?\d*)\s*(?:ms|milliseconds)", body)),
            extract_first_group(r"([A-Z][a-zA-Z]*(?:Exception|Error|Fault))", body, ""),
            float(extract_first_group(wait_pattern, body)),
            int(extract_first_group(r"(?i)(?:retry|attempt)\s*[#:=]?\s*(\d+)", body)),
        )
        for body in bodies
    ]
