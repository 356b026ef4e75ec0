"""Differential tests of Spark against Python's JSON parser on thousands of synthetic, deliberately corrupted lines."""

import json
import random
from collections import Counter

import pytest

from tests.builders import to_multiset, make_delivery, event, make_df
from wardlake.operators import events
from wardlake.schemas import DELIVERED_LINE_SCHEMA, VITAL_COLUMNS

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def lines() -> list[str]:
    rng = random.Random(6)
    edge_case_values = [None, -1, 0, True, "", "72", [], [{}], {}, {"k": [1]}]
    tokens = [*'{}[]":,\\ \t01.-eé', "", "null", "true", '""', "NaN"]

    def fuzz_value(default: object) -> object:
        return default if rng.random() < 0.85 else rng.choice(edge_case_values)

    def generate_event() -> dict:
        metadata = fuzz_value(
            {"source": fuzz_value("a\\"), "is_test": fuzz_value(False)}
        )
        return event(
            fuzz_value("r-1"),
            'P": 1,',
            fuzz_value(72.5),
            metadata=metadata,
            extra=[1, {"k": "v"}, None],
        )

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(tokens)
                + text[start + rng.choice([0, 0, 1, 4, 5, 20]) :]
            )
        return text

    return [
        corrupt(json.dumps(generate_event(), separators=rng.choice([(",", ":"), None])))
        for _ in range(6000)
    ]


def parse(line: str) -> dict | None:
    try:
        parsed = json.loads(line, parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def error_type(line: str) -> str | None:
    parsed = parse(line)
    if parsed is None:
        return "not_json_object"

    def is_type_or_null(json_type: str, parent: dict | None, name: str) -> bool:
        return JSON_TYPES.get(type((parent or {}).get(name)), json_type) == json_type

    has_valid_types = (
        all(is_type_or_null("object", parsed, name) for name in ("data", "metadata"))
        and all(
            is_type_or_null("number", parsed.get("data"), name)
            for name in VITAL_COLUMNS
        )
        and is_type_or_null("boolean", parsed.get("metadata"), "is_test")
    )
    return None if has_valid_types else "wrong_type"


def test_parse_lines_error_types_match_python_parser(spark, lines):
    parsed_df = events.parse_lines(
        make_df(spark, "line string", [(line,) for line in lines])
    )
    expected = Counter((line, error_type(line)) for line in lines)
    assert {error for _, error in expected} == {None, *events.ERROR_TYPES}
    assert to_multiset(parsed_df, "line", "error_type") == expected


def test_profile_fields_counts_match_python_parser(spark, lines):
    expected = Counter()
    for parsed in filter(None, map(parse, lines)):
        fields = list(parsed.items())
        for parent in ("data", "metadata"):
            if isinstance(parsed.get(parent), dict):
                fields += [
                    (f"{parent}.{key}", value) for key, value in parsed[parent].items()
                ]
        expected.update(
            {(path, JSON_TYPES.get(type(value), "null")) for path, value in fields}
        )

    profile_df = events.profile_fields(
        make_df(
            spark, DELIVERED_LINE_SCHEMA, [make_delivery(0, 1, line) for line in lines]
        )
    )
    assert {row[:2]: row.n_lines for row in profile_df.collect()} == expected
