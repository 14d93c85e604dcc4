"""Column expression tests against plain Python results. Malformed inputs are synthetic."""

import itertools
from datetime import date, datetime

from pyspark.sql.functions import array, concat_ws

from ticketmill.functions import measures, sla, text, times
from ticketmill.functions.departments import split_department


def evaluate(spark, column_fn, inputs, schema="a string"):
    df = spark.createDataFrame(
        [v if isinstance(v, tuple) else (v,) for v in inputs], schema
    )
    return (
        df.select(column_fn(*df.columns).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def try_strptime(value, pattern):
    try:
        return datetime.strptime(value, pattern)
    except ValueError:
        return None


DATE_STRINGS = [
    "/".join(parts)
    for parts in itertools.product(
        ["1", "01", " 1", " 01", "  1", "0", "27", "29", "31", "32", "001", ""],
        ["2", "03", "13", "0", " 3"],
        ["2022", "2024", "22", "0000", "0001", "1582", "9999", "20220"],
    )
]
TIME_SUFFIXES = [
    "",
    " 9:5",
    " 02:30",
    "\t\n 23:59",
    " 24:00",
    " 9:60",
    " 9:05:00",
    " 9:05 ",
    " 9:05\n",
    "9:05",
]


def test_parse_timestamp_matches_strptime(spark):
    inputs = [day + suffix for day in DATE_STRINGS for suffix in TIME_SUFFIXES] + [
        "2022-03-05 09:07",
        "",
        "now",
    ]
    expected = [try_strptime(value, "%d/%m/%Y %H:%M") for value in inputs]
    assert evaluate(spark, times.parse_timestamp, inputs) == expected


def test_parse_date_matches_strptime(spark):
    inputs = [
        day + suffix for day in DATE_STRINGS for suffix in ("", " ", "\n", " 09:05")
    ]
    parsed = [try_strptime(value, "%d/%m/%Y") for value in inputs]
    assert evaluate(spark, times.parse_date, inputs) == [
        ts and ts.date() for ts in parsed
    ]


def test_parse_timestamp_requires_ascii_digits_and_whitespace(spark):
    inputs = [
        "١/2/2022 9:05",
        "1/2/2022\u00a09:05",
        "1/2/２０２２ 9:05",
        "+1/2/2022 9:05",
        None,
    ]
    assert evaluate(spark, times.parse_timestamp, inputs) == [None] * len(inputs)


def test_request_bounds_must_be_exact_iso_dates(spark):
    inputs = [
        "2022-03-01",
        "2022-3-1",
        "2022-02-30",
        "2022-03-01 ",
        "2022-03",
        "01/03/2022",
        None,
    ]
    assert (
        evaluate(spark, times.parse_iso_date, inputs) == [date(2022, 3, 1)] + [None] * 6
    )


def test_hours_between_floors_wall_clock_difference(spark):
    cases = {
        ("3/1/2022 8:00", "3/1/2022 12:59"): 4,
        ("3/1/2022 10:59", "3/1/2022 11:01"): 0,
        ("3/1/2022 9:05", "3/1/2022 8:35"): -1,
        ("3/1/2022 9:00", "3/1/2022 8:00"): -1,
        ("27/3/2022 1:00", "27/3/2022 4:00"): 3,
        ("30/10/2022 1:00", "30/10/2022 4:00"): 3,
        ("1/1/0001 0:00", "31/12/9999 23:59"): 87_649_415,
        ("3/1/2022 9:00", None): None,
    }

    def compute_hours(start, end):
        return times.hours_between(
            times.parse_timestamp(start), times.parse_timestamp(end)
        )

    assert evaluate(spark, compute_hours, cases, "a string, b string") == list(
        cases.values()
    )


def test_timestamp_in_dst_gap_round_trips_through_epoch_minutes(spark):
    def round_trip(value):
        epoch_minutes = times.to_epoch_minutes(times.parse_timestamp(value))
        return times.format_iso(times.from_epoch_minutes(epoch_minutes))

    inputs = ["27/03/2022 02:30", "31/12/1969 23:59"]
    assert evaluate(spark, round_trip, inputs) == [
        "2022-03-27 02:30:00",
        "1969-12-31 23:59:00",
    ]


def test_week_of_maps_sunday_to_previous_monday(spark):
    assert evaluate(spark, times.week_of, [date(2022, 1, 2)], "a date") == [
        date(2021, 12, 27)
    ]


def test_split_department_splits_on_first_parentheses(spark):
    cases = {
        "Systems (OPS)": ["Systems", "OPS"],
        "Systems (North) (OPS)": ["Systems", "North"],
        "Systems(OPS)": ["Systems(OPS", ""],
        "Systems  ( OPS )": ["Systems ", " OPS "],
        "Systems (OPS": ["Systems", "OPS"],
        "Systems": ["Systems", None],
        "": ["", None],
        None: [None, None],
    }
    parts = evaluate(spark, lambda col: array(*split_department(col).values()), cases)
    assert parts == list(cases.values())


def test_priority_lookup_requires_exact_match(spark):
    def describe_priority(priority):
        lookups = (
            sla.priority_rank,
            sla.priority_label,
            sla.sla_threshold,
            sla.is_known_priority,
        )
        return concat_ws("|", *[lookup(priority) for lookup in lookups])

    priorities = [
        "Crítica",
        "Alta",
        "Media",
        "Baja",
        "Cri\u0301tica",
        "Alta ",
        "ALTA",
        None,
    ]
    expected_valid = [
        "1|Critical|4|true",
        "2|High|8|true",
        "3|Medium|120|true",
        "4|Low|360|true",
    ]
    assert (
        evaluate(spark, describe_priority, priorities) == expected_valid + ["false"] * 4
    )


def test_measures_round_half_away_from_zero(spark):
    ratios = [
        (201, 200),
        (-201, 200),
        (1_004_999_999_999_999, 10**15),
        (1, 0),
        (None, 3),
    ]
    means = evaluate(spark, measures.rounded_mean, ratios, "a long, b long")
    assert means == [1.01, -1.01, 1.0, None, None]
    percentages = evaluate(
        spark, measures.rounded_percentage, [(2, 3), (1, 128)], "a long, b long"
    )
    assert percentages == [66.6667, 0.7813]


def test_tokenization_excludes_identifiers(spark):
    sentence = "El BOTÓN de APP-FELIX falla: ver INC000000000001, hilo=12 en D:\\datos"
    assert evaluate(spark, text.words, [sentence, None]) == [
        ["el", "botón", "de", "falla", "ver", "en"],
        [],
    ]
