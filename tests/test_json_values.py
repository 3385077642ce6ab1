"""Tests comparing the JSON functions with Python's parser. The malformed documents are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from tests.support import evaluate_expression

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,24})(\.[0-9]{1,20})?([eE][+-]?[0-9]{1,3})?", fullmatch=True
)
STRINGS = st.builds(
    json.dumps,
    st.text(':"\\{}[],-1.e \ntrué😀', max_size=8) | st.sampled_from(["true", "source"]),
    ensure_ascii=st.booleans(),
)
DOCUMENTS = st.recursive(
    NUMBERS | STRINGS | st.sampled_from(["true", "false", "null"]),
    lambda children: st.lists(children, max_size=4).map(
        lambda items: "[" + " ,\n".join(items) + "]"
    )
    | st.lists(st.tuples(STRINGS, children), max_size=4).map(
        lambda pairs: "{" + ",".join(map(" : ".join, pairs)) + "}"
    ),
    max_leaves=8,
)


def parse_json_with_raw_numbers(text: str):
    """Parse JSON so that numbers compare by their literal text rather than by value."""
    return json.loads(
        text,
        parse_int=lambda literal: (literal,),
        parse_float=lambda literal: (literal,),
    )


def is_integer(value):
    return J.has_type(value, "integer")


def read(spark, function, json_texts):
    return evaluate_expression(
        spark,
        function(J.member(J.parse_object("value"), "v")),
        [f'{{"v": {text}}}' for text in json_texts],
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(st.lists(DOCUMENTS, min_size=25, max_size=25))
def test_round_trip_and_with_members_preserve_values(spark, documents):
    results = read(
        spark,
        lambda v: F.array(J.as_json(v), J.with_members(v, {"source": F.lit("here")})),
        documents,
    )
    for document, (round_tripped, with_source) in zip(documents, results):
        original = parse_json_with_raw_numbers(document)
        assert parse_json_with_raw_numbers(round_tripped) == original
        assert parse_json_with_raw_numbers(with_source) == {
            **(original if isinstance(original, dict) else {}),
            "source": "here",
        }
        assert [
            name for name, _ in json.loads(with_source, object_pairs_hook=list)
        ].count("source") == 1


def test_accepts_only_a_single_well_formed_json_object(spark):
    valid_docs = ["{}", ' \n{"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    invalid_docs = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '""',
        "{",
        "{}{}",
        "{},{}",
        "{} x",
        "{}]",
        "{'a': 1}",
        "{1: 2}",
    ]
    invalid_docs += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1,]}',
        '{"a": "\t"}',
        '{"a": "\\q"}',
        '{"a": tru, "b": 1}',
    ]
    invalid_docs += ['{"data":[{"id":1}]},null,{}] junk', '{},{"end":1}] junk']
    assert evaluate_expression(
        spark, J.is_single_json_object("value"), valid_docs + invalid_docs
    ) == [True] * 3 + [False] * len(invalid_docs)


@pytest.mark.parametrize(
    "member",
    ['"a": ' + "[" * 1100 + "]" * 1100, f'"{"a" * 60_000}": 1'],
    ids=["deep", "long"],
)
def test_valid_json_exceeding_spark_parser_limits_raises(spark, member):
    with pytest.raises(Exception, match="valid JSON"):
        evaluate_expression(spark, J.is_single_json_object("value"), [f"{{{member}}}"])


def test_validity_of_mutated_documents_matches_python_parser(spark):
    original = '{"data": [{"id": -10.5e3, "a\\"b": "x\\u00e9", "c": [true, null]}, "y"], "n": {}}'
    replacements = ["", *'"\\{}[],:0.e -']
    mutated_docs = [original[:end] for end in range(len(original))]
    mutated_docs += [
        original[:index] + replacement + original[index + 1 :]
        for index in range(len(original))
        for replacement in replacements
    ]

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    assert evaluate_expression(
        spark, J.is_single_json_object("value"), mutated_docs
    ) == list(map(is_json_object, mutated_docs))


def test_long_escaped_string_is_parsed_without_truncation(spark):
    text = 'é"\\\n7' * 100_000
    assert read(spark, J.as_text, [json.dumps(text)]) == [text]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            J.as_text,
            {
                "7": "7",
                '"7"': "7",
                "7.0": "7.0",
                "11906000.50": "11906000.50",
                '":a:"': ":a:",
                "null": None,
            },
        ),
        (
            J.as_double,
            {
                "4.7": 4.7,
                '"+4.7"': 4.7,
                "1e2": 100.0,
                '"1e2"': None,
                "1e999": None,
                "true": None,
                '""': None,
            },
        ),
        (
            J.as_integer,
            {
                "4.7": 4,
                '"-4.7"': -4,
                "-0.5": 0,
                "1.5e1": 15,
                "1e19": None,
                '"1,204"': None,
                "[4]": None,
            },
        ),
        (
            J.as_integer,
            {
                str(2**63 - 1): 2**63 - 1,
                f"{2**53 + 1}.9": 2**53 + 1,
                str(2**63): None,
                '" 4"': None,
            },
        ),
        (
            is_integer,
            {
                "5": True,
                "-5": True,
                "9" * 40: True,
                "5.0": False,
                "5e0": False,
                '"5"': False,
                '"5:"': False,
            },
        ),
        (
            J.member_names,
            {
                '{"a": null, "a": 1, "B": {"c": 1}}': ["a", "B"],
                "{}": [],
                "[]": None,
                '"{}"': None,
            },
        ),
    ],
)
def test_conversions(spark, function, cases):
    assert dict(zip(cases, read(spark, function, cases))) == cases
