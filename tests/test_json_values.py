"""Test the JSON parser against Python's ``json`` module on synthetic valid and malformed documents."""

import json
import random

import pytest
from pyspark.sql.functions import array, col, isnotnull, length, size, transform

from sojourn.functions.json_values import (
    field_text,
    json_type,
    text_array,
    with_fields,
    with_members,
)
from sojourn.operators.staging import filter_loadable, stage_lines
from tests.support import lines, collect_tuples

SENTINEL_CHAR = chr(0xFDD0)
SCALARS = [
    *"0 -0 7 7.0 7.50 1e3 1E+3 -2.5e-7 1e400 10000000.0 20240131 true false null".split(),
    "1" * 60,
    *map(
        json.dumps,
        ["", "7", "7.50", "true", "null", "[1]", "{}", 'a":5,"b', "\\", '\\"', "é\n"],
    ),
    *(
        f'"{text}"'
        for text in (
            SENTINEL_CHAR,
            f"{SENTINEL_CHAR}7",
            f'\\"{SENTINEL_CHAR}7\\"',
            "端末",
        )
    ),
    json.dumps(f"{SENTINEL_CHAR}7"),
]


class RawJsonNumber(str):
    """A JSON number that preserves its source text."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{" + ",".join(f"{compact(k)}:{compact(v)}" for k, v in value.items()) + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value
        if isinstance(value, RawJsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def text_of(value):
    return value if value is None or isinstance(value, str) else compact(value)


def json_type_name(value):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    return type_names.get(type(value), "null")


def random_value(rng, depth=0):
    type_selector = rng.random() if depth < 3 else 1
    if type_selector < 0.15:
        return (
            "["
            + " , ".join(random_value(rng, depth + 1) for _ in range(rng.randrange(4)))
            + "]"
        )
    if type_selector < 0.3:
        return random_object(
            rng, rng.sample(["a", "z", "true", "[b"], rng.randrange(4)), depth + 1
        )
    return rng.choice(SCALARS)


def random_object(rng, keys, depth=0):
    padding = rng.choice(["", " ", "\n\t"])
    members = (
        f'{padding}"{key}"{padding}:{padding}{random_value(rng, depth)}{padding}'
        for key in keys
    )
    return "{" + ",".join(members) + "}"


def corrupt_text(rng, text):
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(["", *"{}[],:\"'\\ 0\tx"])
        + text[offset + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(11)
    valid_docs = [
        random_object(rng, rng.choices("aabA", k=rng.randrange(5))) for _ in range(3000)
    ]
    edge_cases = [
        "{}{}",
        "{},{}",
        "{}]",
        "{},null]",
        "[{}]",
        "{1:2}",
        '{"a":NaN}',
        '""',
        "7",
        "",
        None,
    ]
    return valid_docs + [corrupt_text(rng, text) for text in valid_docs] + edge_cases


def test_with_fields_preserves_source_values(spark, documents):
    value = col("fields.a")
    parsed_df = with_fields(lines(spark, *documents), "doc", ["a"])
    for doc, is_object, text, items in collect_tuples(
        parsed_df, "doc", isnotnull("fields"), field_text(value), text_array(value)
    ):
        parsed = parse_json_object(doc)
        expected = (parsed or {}).get("a")
        assert is_object == (parsed is not None), doc
        assert text == text_of(expected), doc
        assert items == (
            list(map(text_of, expected)) if isinstance(expected, list) else None
        ), doc


def test_with_members_returns_last_value_and_type_per_key(spark, documents):
    member_details = transform(
        "members",
        lambda member: array(
            field_text(member.key), json_type(member.value), field_text(member.value)
        ),
    )
    for doc, members in collect_tuples(
        with_members(lines(spark, *documents), "doc"), "doc", member_details
    ):
        parsed = parse_json_object(doc)
        if parsed is None:
            assert members is None, doc
        else:
            expected = [
                [key, json_type_name(value), text_of(value)]
                for key, value in parsed.items()
            ]
            assert sorted(members) == sorted(expected), doc


def test_staged_payload_unwraps_object_id_and_sets_partition_date(spark):
    rng = random.Random(5)
    ids = [
        '{"$oid":"5f"}',
        '{ "$oid" : "a\\"b" }',
        '{"$oid":5}',
        '{"$oid":"5f","x":1}',
        '"5f"',
    ]
    documents = []
    for session_id in range(1500):
        extra_keys = rng.choices(["a", "partition_date"], k=2)
        members = [
            f'"_id":{rng.choice(ids)}',
            f'"session_id":{session_id}',
            '"start_time":"2024-03-05"',
            *(f'"{key}":{random_value(rng)}' for key in extra_keys),
        ]
        if rng.random() < 0.5:
            rng.shuffle(members)
        documents.append(" {" + ", ".join(members) + "}\r\n")

    staged_rows = collect_tuples(
        filter_loadable(stage_lines(lines(spark, *documents))), "seq", "data"
    )
    assert len(staged_rows) == len(documents)
    for seq, payload in staged_rows:
        expected = parse_json_object(documents[seq - 1]) | {
            "partition_date": "2024-03-05"
        }
        if expected["_id"] in ({"$oid": "5f"}, {"$oid": 'a"b'}):
            expected["_id"] = expected["_id"]["$oid"]
        actual = parse_json_object(payload)
        assert payload.count('"partition_date"') == 1
        assert {k: compact(actual[k]) for k in actual} == {
            k: compact(expected[k]) for k in expected
        }


def test_large_documents_are_not_truncated(spark):
    items = [1.50, 'x\\"' * 5] * 50_000
    parsed_df = with_fields(
        lines(spark, {"a": items, "b": "y" * 10**6}), "doc", ["a", "b"]
    )
    sizes = size(text_array(col("fields.a"))), length(field_text(col("fields.b")))
    assert collect_tuples(parsed_df, *sizes) == [(100_000, 10**6)]
