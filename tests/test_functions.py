"""Test column functions on synthetic edge cases and against Python's parsers on generated text."""

import ast
import csv
import io
import json
import random
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citydesk.functions import colors, csv_text, export_fields, numbers, text, times
from citydesk.functions.documents import map_documents
from citydesk.functions.json_text import is_json_object
from citydesk.functions.logits import threshold_logits
from citydesk.functions.printed_lists import parse_printed_list
from tests.support import NAN, assert_same_rows, at, evaluate_column_function

few_examples = settings(max_examples=8, deadline=None, database=None)


def assert_function_outputs(spark, function, cases, input_type="string"):
    results = evaluate_column_function(spark, function, list(cases), input_type)
    assert_same_rows(list(zip(cases, results)), list(cases.items()))


def test_parse_export_time_ignores_hour_only_positive_offset_and_applies_others(spark):
    cases = {
        "2024-01-01 10:00:00+07": at(10),
        "2024-01-01 10:00:00+07:00": at(3),
        "2024-01-01 10:00:00+07:00+00": at(3),
        "2024-01-01 10:00:00+07+08": at(3),
        "2024-01-01 10:00:00+99": at(10),
        "2024-01-01 10:00:00-05": at(15),
        "2024-01-01 10:00:00": at(10),
        "2024-01-01T10:00:00Z": at(10),
        "2024-01-01 10:30": at(10.5),
        "2024-01-01 10:00:00.12345+00": at(10).replace(microsecond=123450),
        "2024-03-10 02:30:00+00": at(2.5).replace(month=3, day=10),
    }
    assert_function_outputs(spark, times.parse_export_time, cases)


def test_parse_export_time_returns_null_unless_valid_year_first_timestamp(spark):
    invalid_values = [
        "2024-02-30 10:00:00",
        "01/02/2024 10:00",
        "2024",
        "10:00:00",
        "now",
        "",
        "\n",
        None,
    ]
    invalid_values += ["2024-01-01 10:00:00+junk", "2024-01-01 10:5:7"]
    invalid_values += [
        f"{value}+{hours}" for value in invalid_values for hours in ("00", "07", "08")
    ]
    assert_function_outputs(
        spark, times.parse_export_time, dict.fromkeys(invalid_values)
    )


def test_date_and_ntz_conversions_use_utc(spark):
    date_cases = {at(0): date(2024, 1, 1), at(-1e-9): date(2023, 12, 31)}
    assert_function_outputs(spark, times.utc_day, date_cases, "timestamp")
    dst_timestamps = [at(day * 24 + hour) for day in (69, 307) for hour in range(12)]
    assert_function_outputs(
        spark,
        lambda timestamp: times.from_utc_ntz(times.to_utc_ntz(timestamp)),
        dict(zip(dst_timestamps, dst_timestamps)),
        "timestamp",
    )


def test_coordinates_are_parsed_independently_in_lon_lat_order(spark):
    cases = {
        "100.5, 13.75": (100.5, 13.75),
        "100.5,13.75,0": (100.5, 13.75),
        "100.5": (100.5, None),
        "x,-1e1": (None, -10.0),
        "NaN,NaN": (NAN, NAN),
        "1d,2f": (None, None),
        "n/a": (None, None),
        ",": (None, None),
        None: (None, None),
    }

    def parse_coordinates(coords):
        return F.array(
            export_fields.parse_longitude(coords), export_fields.parse_latitude(coords)
        )

    assert_function_outputs(spark, parse_coordinates, cases)


def test_parse_category_list_preserves_order_and_duplicates(spark):
    cases = {
        "{b, a,,b}": ["b", "a", "b"],
        "{ free wifi ,ถนน}": ["free wifi", "ถนน"],
        "{a},{b}": ["a}", "{b"],
        "x{\ta\n}y": ["\ta\n"],
        "{}": [],
        "{ , }": [],
        "}a{": [],
        "road": [],
        None: None,
    }
    assert_function_outputs(spark, export_fields.parse_category_list, cases)


def test_has_category_matches_parsed_list(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("{}, a\n", k=rng.randrange(8))) for _ in range(3000)]

    def matches_parsed_list(raw_categories):
        return export_fields.has_category(raw_categories) == (
            F.size(export_fields.parse_category_list(raw_categories)) > 0
        )

    assert all(evaluate_column_function(spark, matches_parsed_list, texts))


def test_number_parsing(spark):
    null_cases = dict.fromkeys([" - ", "", "NaN", "Infinity", "3d", "1 2", None])
    assert_function_outputs(
        spark,
        numbers.parse_number,
        {" 3 ": 3.0, ".5": 0.5, "1,000": None, **null_cases},
    )
    assert_function_outputs(
        spark, numbers.parse_grouped_number, {" 1,234.5": 1234.5, **null_cases}
    )
    count_cases = {"1,024": 1024, "3.0": 3, "3.5": None, "9" * 20: None, **null_cases}
    assert_function_outputs(spark, numbers.parse_grouped_count, count_cases)
    assert_function_outputs(spark, numbers.ascii_digits, {"๑๒,๓4": "12,34", "٤٢": "42"})


def test_area_names_are_stripped_of_designator_and_whitespace(spark):
    cases = {"\tเขต ลูมาริน\xa0": "ลูมาริน", "เขตaเขต b": "a b", "เขต": "", None: None}
    assert_function_outputs(
        spark, lambda name: text.strip_area_word(name, text.DISTRICT_WORD), cases
    )
    prefix_cases = {"\xa0Khet Dang ": "Dang", "abc": ""}
    assert_function_outputs(
        spark, lambda name: text.drop_name_prefix(name, 5), prefix_cases
    )


def test_fill_placeholder_replaces_only_known_missing_value_markers(spark):
    missing_cases = dict.fromkeys(
        [None, "", " NA\xa0", "[]", "na", "-", "NaN"], "ไม่มี"
    )
    assert_function_outputs(
        spark,
        text.fill_placeholder,
        {**missing_cases, "N/A": "N/A", " ['a'] ": " ['a'] "},
    )


def test_character_ngrams_count_code_points(spark):
    cases = {
        "ab\nab": ["ab", "b\n", "\na"],
        "🙏ก🙏": ["🙏ก", "ก🙏"],
        "a": [],
        None: None,
    }
    assert_function_outputs(spark, lambda value: text.character_ngrams(value, 2), cases)


def test_rank_colors(spark):
    cases = {
        1: "#ff0000",
        2: "#008000",
        3: "#0000ff",
        **dict.fromkeys([0, 4, None], "#a0a0a0"),
    }
    assert_function_outputs(spark, colors.rank_color_hex, cases, "int")
    assert_function_outputs(
        spark, lambda rank: colors.rgb_to_hex(colors.rank_color(rank)), cases, "int"
    )


def test_threshold_logits_includes_zero(spark):
    cases = {(0.0, -1e-300, 2.0): [0, 2], (-1.0, -1.0, -1.0): []}
    assert_function_outputs(spark, threshold_logits, cases, "array<double>")
    with pytest.raises(ValueError):
        threshold_logits(F.col("logits"), probability=1)


def test_parse_printed_list(spark):
    cases = {
        """ ['a', "b's", 'a']\n""": ["a", "b's", "a"],
        r"['\xa0\n\'', '\\x41', '\d', '[x], y', '']": [
            "\xa0\n'",
            r"\x41",
            r"\d",
            "[x], y",
            "",
        ],
        "[]": [],
        **dict.fromkeys(
            ["NA", "", "[1]", "['a'", "['a'] x", "['a' 'b']", "[null]", None]
        ),
    }
    assert_function_outputs(spark, parse_printed_list, cases)


@few_examples
@given(
    st.lists(
        st.lists(st.text("ab'\"\\xu41,[] \n\t\x00\xa0ก🙏"), max_size=4), min_size=40
    )
)
def test_parse_printed_list_matches_literal_eval(spark, lists):
    literals = [repr(items) for items in lists]
    assert evaluate_column_function(spark, parse_printed_list, literals) == list(
        map(ast.literal_eval, literals)
    )


def test_is_json_object_matches_python_json_parser(spark):
    # Fuzz a valid synthetic document by randomly deleting or inserting characters.
    valid_json = (
        '{"features": [{"a": [1.5, true, null], "b": "x\\n\\u0e01"}, {}], "n": -1e3}'
    )
    rng = random.Random(2)
    texts = [
        valid_json,
        f" {valid_json}\n",
        f"{valid_json},{valid_json}",
        f"[{valid_json}]",
        "{'a': 1}",
        "null",
        "5",
        "",
    ]
    texts += ['{"end_of_checked_text":1,"features":[]}', '{"end_of_checked_text":[{}]}']
    for _ in range(3000):
        position = rng.randrange(len(valid_json) + 1)
        insertion = rng.choice(["", "", *'{}[]",:\\ 0x\n'])
        texts.append(
            valid_json[:position]
            + insertion
            + valid_json[position + rng.choice([0, 1, 99]) :]
        )

    def is_object(candidate):
        try:
            return isinstance(json.loads(candidate), dict)
        except ValueError:
            return False

    cases = {candidate: is_object(candidate) for candidate in texts}
    assert_function_outputs(
        spark, is_json_object, {**cases, '{"a": NaN}': False, None: False}
    )


@few_examples
@given(
    st.lists(
        st.lists(st.text('a,"\\ \r\nก🙏', max_size=6), min_size=1, max_size=4),
        min_size=60,
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_lines_round_trips_csv_writer_output(
    spark, records, quoting, line_terminator
):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    assert evaluate_column_function(spark, csv_text.csv_lines, [buffer.getvalue()]) == [
        records
    ]


def test_csv_parsing_tolerates_irregular_input(spark):
    long_text = 'x""\n' * 200_000
    cases = {
        '\N{BYTE ORDER MARK}a,b\n\n5" pipe,c\nlast,': [
            ["a", "b"],
            ['5" pipe', "c"],
            ["last", ""],
        ],
        "a\rb,c\r\n": [["a\rb", "c"]],
        f'"{long_text}",b\n': [[long_text.replace('""', '"'), "b"]],
        "\n": [],
        "": [],
    }
    assert_function_outputs(spark, csv_text.csv_lines, cases)
    assert_function_outputs(
        spark, csv_text.csv_header, {'\n"a,b",,c\n1': ["a,b", "", "c"], "\n": None}
    )


def test_map_documents_does_not_accumulate_results_in_worker_memory(spark):
    def expand_and_measure_memory(document):
        return document * 5_000, pa.total_allocated_bytes()

    documents_df = spark.range(1_000, 3_000, numPartitions=1).select(
        F.col("id").cast("string")
    )
    result_col = map_documents(
        F.col("id"), expand_and_measure_memory, "text string, held long"
    ).alias("result")
    rows = documents_df.select("id", result_col).collect()
    assert [row.result.text for row in rows] == [
        str(n) * 5_000 for n in range(1_000, 3_000)
    ]
    allocated_bytes = [row.result.held for row in rows]
    assert (
        max(allocated_bytes) - min(allocated_bytes)
        < sum(len(row.result.text) for row in rows) / 10
    )


def test_document_udfs_can_be_combined_and_chained(spark):
    files_df = spark.range(100, numPartitions=1).select(
        F.format_string("a,b%d\n1,2", "id").alias("f")
    )
    header = csv_text.csv_header(F.col("f"))
    lines = csv_text.csv_lines(F.col("f"))
    upper_lines = csv_text.csv_lines(map_documents(F.col("f"), str.upper, "string"))
    assert [
        tuple(row) for row in files_df.select(header, lines, upper_lines).collect()
    ] == [
        (["a", f"b{n}"], [["a", f"b{n}"], ["1", "2"]], [["A", f"B{n}"], ["1", "2"]])
        for n in range(100)
    ]
