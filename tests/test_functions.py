import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from tests.builders import (
    SALT,
    to_multiset,
    make_delivery,
    make_df,
    make_reading,
    subject,
)
from wardlake import schemas
from wardlake.functions import privacy, times, vitals
from wardlake.operators import events


def evaluate(spark, data_type: str, inputs, expression) -> dict:
    """Evaluate an expression over column ``x`` and map each input to its result."""
    results = (
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )
    return dict(zip(inputs, results, strict=True))


def test_parse_iso_timestamp_accepts_only_valid_iso_strings(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    cases = dict.fromkeys(
        ["2025-03-09T12:00:00", "2025-03-09 12:00:00Z", "2025-03-10T01:30:00+13:30"],
        noon,
    )
    cases["2025-03-09T12:00:00.000250"] = noon.replace(microsecond=250)
    cases |= dict.fromkeys(
        [
            None,
            "",
            "2025",
            "2025-03-09",
            "12:00:00",
            "2025-3-9T12:00:00",
            "2025-03-09T12:00",
        ]
    )
    cases |= dict.fromkeys(
        ["2025-02-30T12:00:00", "2025-03-09T24:00:00", "2025-03-09T12:00:60", "now"]
    )
    cases |= dict.fromkeys(
        [
            "2025-03-09T12:00:00\n",
            "2025-03-09T12:00:00 UTC",
            "2025-03-09T12:00:00.1234567",
        ]
    )
    assert evaluate(spark, "string", cases, times.parse_iso_timestamp("x")) == cases


def test_date_and_window_boundaries_use_utc(spark):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5, UTC)
    on_boundary = datetime(2025, 1, 1, 23, 55, tzinfo=UTC)
    boundaries = struct(
        times.utc_date("x").alias("day"), times.window_start("x", 300).alias("window")
    )
    assert evaluate(spark, "timestamp", [pre_epoch, on_boundary], boundaries) == {
        pre_epoch: {
            "day": date(1969, 12, 31),
            "window": datetime(1969, 12, 31, 23, 55, tzinfo=UTC),
        },
        on_boundary: {"day": date(2025, 1, 1), "window": on_boundary},
    }


@pytest.mark.parametrize(
    "values",
    [("2025", "9", "01"), ("2025", "02", "30"), ("x", "01", "01"), (None, "01", "01")],
)
def test_date_of_returns_none_for_invalid_partition_values(values):
    assert times.date_of(values) is None


def test_pseudonym_is_salted_sha256_of_unnormalized_id(spark):
    patient_ids = ["P-1", "p-1", " P-1", "", "é", "é"]
    expected = {patient_id: subject(patient_id) for patient_id in patient_ids} | {
        None: None
    }
    assert evaluate(spark, "string", expected, privacy.pseudonym("x", SALT)) == expected
    assert len(set(expected.values())) == len(expected)


def test_salt_is_not_exposed_in_query_plans(spark, capsys):
    df = spark.range(1).select(privacy.pseudonym(col("id").cast("string"), SALT))
    df.collect()
    for mode in ("extended", "formatted"):
        df.explain(mode)
    assert SALT not in capsys.readouterr().out


def test_short_salt_is_rejected_without_leaking_its_value():
    privacy.require_strong_salt("s" * 32)
    with pytest.raises(ValueError, match="32 characters") as exc_info:
        privacy.require_strong_salt("s" * 31)
    assert "sss" not in str(exc_info.value)


def test_describe_error_masks_pseudonyms():
    error = OSError(f"no row {subject('ann')}!")
    assert privacy.describe_error(error) == f"OSError: no row {subject('ann')[:16]}...!"


def test_describe_error_keeps_root_cause_of_long_error_and_strips_stack_frames():
    error = OSError("x" * 5000 + "\n\tat a frame\nCaused by: a full disk")
    assert (
        privacy.describe_error(error) == f"OSError: {'x' * 5000} Caused by: a full disk"
    )


def test_heart_rate_is_either_valid_or_has_quarantine_reason(spark):
    cases = dict.fromkeys([0.0, 72.0, 300.0]) | {
        None: vitals.MISSING,
        -0.1: vitals.BELOW_MINIMUM,
    }
    cases |= dict.fromkeys([300.1, float("nan"), float("inf")], vitals.ABOVE_MAXIMUM)
    assert evaluate(spark, "double", cases, vitals.quarantine_reason("x")) == cases
    assert evaluate(spark, "double", cases, vitals.is_valid_heart_rate("x")) == {
        x: not reason for x, reason in cases.items()
    }


def test_warehouse_casts_truncate_round_and_return_null_on_overflow(spark):
    cases = {
        36.665: (36, Decimal("36.67")),
        -1.995: (-1, Decimal("-2.00")),
        99.995: (99, None),
    }
    cases |= dict.fromkeys([3e9, float("nan"), float("-inf"), None], (None, None))
    df = make_df(
        spark,
        schemas.LAKE_SCHEMA,
        [{"heart_rate": x, "temperature_celsius": x} for x in cases],
    )
    typed_df = df.withColumns(vitals.cast_vitals_for_warehouse()).select(
        "heart_rate", "temperature_celsius"
    )
    assert [tuple(row) for row in typed_df.collect()] == list(cases.values())


def test_reject_reason_reports_first_failed_warehouse_rule(spark):
    cases = {
        None: make_reading("", "h", 1, source="é" * 100),
        "missing_record_id": make_reading(None, None, 1),
        "missing_patient_id": make_reading("r" * 65, None, 1),
        "missing_timestamp": make_reading("r", "h", 1, timestamp=None),
        "record_id_too_long": make_reading("r" * 65, "h", 1, version="v" * 21),
        "version_too_long": make_reading("r", "h", 1, version="v" + " " * 20),
    }
    reasons_df = make_df(spark, schemas.LAKE_SCHEMA, cases.values()).select(
        vitals.reject_reason()
    )
    assert [reason for (reason,) in reasons_df.collect()] == list(cases)


def test_parse_lines_enforces_strict_json(spark):
    # The malformed lines are synthetic test data.
    valid_lines = [
        "{}",
        ' {"data": null, "new": [1]} ',
        '{"data": {"heart_rate": 7e1}}',
        '{"Data": 1, "record_id": 5}',
    ]
    wrong_type = [
        '{"data": 1}',
        '{"data": []}',
        '{"data": ""}',
        '{"metadata": {"is_test": "true"}}',
    ]
    wrong_type += [
        json.dumps({"data": {"heart_rate": value}})
        for value in ("72", "NaN", "", True, [72])
    ]
    not_json_object = [
        "{",
        "null",
        "42",
        "[{}]",
        "{} junk",
        "{}{}",
        "{},{}",
        "{'a': 1}",
        '{"a": 1,}',
        '{"a": NaN}',
    ]
    not_json_object += ['{"a": 01}', '{"a": "\t"}', '{},{"_end":""}]}', '{"data": 1']
    lines_df = make_df(
        spark,
        "line string",
        [(line,) for line in [*valid_lines, *wrong_type, *not_json_object, "", " \t"]],
    )

    assert dict(
        events.parse_lines(lines_df).select("line", "error_type").collect()
    ) == (
        dict.fromkeys(valid_lines)
        | dict.fromkeys(wrong_type, "wrong_type")
        | dict.fromkeys(not_json_object, "not_json_object")
    )


def test_non_string_values_in_string_fields_are_coerced_to_json_text(spark):
    lines_df = make_df(
        spark,
        "line string",
        [(r'{"record_id": 5, "patient_id": "P-1", "event_type": [true]}',)],
    )
    row = events.flatten(events.decoded_events(events.parse_lines(lines_df))).first()
    assert (row.record_id, row.patient_id, row.event_type, row.heart_rate) == (
        "5",
        "P-1",
        "[true]",
        None,
    )


def test_profile_fields_distinguishes_json_types_and_counts_each_line_once(spark):
    lines = [
        r'{"a": "1", "a": 1, "b\"": {"deep": 1}, "data": {"x": "{", "y": null, "z": [], "y": true}, "data.x": ""}',
        '{"a": -1.5, "metadata": "{}"}',
        '{"a": 1',
    ]
    profile_df = events.profile_fields(
        make_df(
            spark,
            schemas.DELIVERED_LINE_SCHEMA,
            [make_delivery(1, 1, line) for line in lines],
        )
    )
    assert set(to_multiset(profile_df, "path", "json_type", "n_lines", "known")) == {
        ("a", "number", 2, False),
        ('b"', "object", 1, False),
        ("data", "object", 1, True),
        ("data.x", "string", 1, False),
        ("data.y", "boolean", 1, False),
        ("data.z", "array", 1, False),
        ("metadata", "string", 1, True),
    }
