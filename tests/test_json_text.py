"""Tests that the JSON expressions match Python's parser on handwritten and fuzzed inputs."""

import math
import random

import pytest
from pyspark.sql.functions import col

from peerscreen.functions import json_text, sanitizing
from peerscreen.operators.snapshot import sanitize_payloads_with_count
from tests import awkward, plain
from tests.helpers import records

KEYS = ["a", "b", "x.y"]
SCALARS = [
    *awkward.EDGE_CASE_VALUES,
    *(
        "1e999",
        "-1E+400",
        "1.7e308",
        "1.8e308",
        "0.001e310",
        "1e-999",
        "9" * 308,
        "9" * 310,
        "-" + "1" * 400 + ".5",
    ),
    *(
        "+INF",
        "-INF",
        "+Infinity",
        "INF",
        "nan",
        "-NaN",
        "01",
        "1.",
        ".5",
        "+1",
        "tru",
        "0.1234567890123456789012",
    ),
    *(
        '"\\u004eaN"',
        '"\\u0074rue"',
        '"\\tinf\\n"',
        '"\\u002binfinity\\u3000"',
        '"\u2003nan"',
        '"+nan"',
        '"infinit"',
    ),
    *(
        '"NaN, Infinity"',
        '"say \\"nan"',
        '"\\\\"',
        '"\\\\tnan"',
        '"+INF -INF"',
        '"{\\"a\\": NaN}"',
        '"$5"',
        '"gap"',
    ),
    *(
        '"\\q"',
        '"raw\ttab"',
        '"١٢"',
        '"1_000"',
        '"İnf"',
        '"😀"',
        '"\\ud83d\\ude00"',
        "[]",
        "{}",
    ),
]
# Synthetic inputs that are deliberately malformed or only resemble a single JSON object.
JSON_TEXTS = [
    *awkward.INVALID_PAYLOADS,
    *(
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1}],"x":[{}',
        '{"a":1}]}',
        '{"a":1,}',
    ),
    *(
        '{"a":[1,}],"b":1}',
        '{"a":{"x":[1,}]},"b":1}',
        '{"a":"x" "b":1}',
        "}",
        "{,}",
        "{1}",
        "{ }",
        '{"a}',
        '{"a":"x}',
    ),
    *(
        '{"a":1}],"items":[{"a":2}',
        '{"a":1},{"end":0}',
        '{"a":1},{"end":0}]} more',
        '{"end":"x","a":1}',
    ),
    *(
        '\ufeff{"a":1}',
        "{a:1}",
        '{"a":1}//',
        '\r\n\t {"a" : 1 } \n',
        '{"corrupt":"x","items":3,"a":2}',
        '{"":NaN}',
    ),
    *(
        '{"a":1,"a":null}',
        '{"a":NaN,"a":2}',
        '{"a":true,"a":"true"}',
        '{"a":{"x":NaN,"x":1},"b":[{"y":1,"y":NaN}]}',
    ),
    *(
        '{"\\u0061":3}',
        '{"nan" :"nan" ,"inf"\n:1}',
        '{"a":NaN,"b":[{"c":" +INF "}],"inf":"-nan"}',
        "3",
        '"text"',
    ),
    ' {"A": [], "A": "Infinity"}',
    '{"long":"' + 'It finances \\"things\\". ' * 20_000 + '","a":"Infinity"}',
    '{"wide":[' + "1.5, NaN, " * 20_000 + '0],"a":7}',
    '{"deep":' + "[" * 200 + "NaN" + "]" * 200 + "}",
    '{"deep": '
    + '[{"x":' * 550
    + '"a,]"'
    + "}, 1]" * 550
    + ', "a": "3", "b": NaN, "b": null, "deep" : {}}',
    '{"deep":' + "[" * 1100 + "NaN" + "]" * 1100 + ',"a":1}',
    '{"deep":' + "[" * 1100 + "]" * 1099 + "}",
    '{"a":' + "1" * 1200 + ',"b":0.' + "3" * 1200 + "}",
    '{"'
    + "k" * 60_000
    + '": 1, "'
    + "k" * 60_000
    + '\\n" : [{"'
    + "é" * 60_000
    + '": NaN}], "a": "2"}',
    '{"' + "k" * 60_000 + '\\q": 1}',
]


def generate_json_value(rng, depth):
    kind = rng.random() if depth < 3 else 0
    if kind < 0.7:
        return rng.choice(SCALARS) if rng.random() < 0.5 else repr(rng.uniform(-50, 50))
    if kind < 0.85:
        return (
            "["
            + ", ".join(
                generate_json_value(rng, depth + 1) for _ in range(rng.randrange(3))
            )
            + "]"
        )
    return generate_json_object(rng, depth + 1)


def generate_json_object(rng, depth=0):
    colon, comma = rng.choice([(":", ","), (": ", ", "), (" :\n", " ,\t")])
    keys = rng.choices([*KEYS, "nan", "A", "é"], k=rng.randrange(5))
    return (
        "{"
        + comma.join(f'"{key}"{colon}{generate_json_value(rng, depth)}' for key in keys)
        + "}"
    )


def damaged(rng, text):
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(["", *'{}[]",: e-'])
        + rng.choice([text[offset:], text[offset + 1 :], ""])
    )


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(3)
    objects = [generate_json_object(rng) for _ in range(3000)] + [
        f'{{"a": {scalar}}}' for scalar in SCALARS
    ]
    without_surrogates = [text for text in objects if "\\ud8" not in text]
    all_texts = (
        JSON_TEXTS + objects + [damaged(rng, text) for text in without_surrogates]
    )
    return spark.createDataFrame([(text,) for text in all_texts], "text string")


def evaluate_column(df, column):
    return [
        (row["text"], row["result"]) for row in records(df.withColumn("result", column))
    ]


def test_is_valid_object_requires_exactly_one_object(texts):
    for text, is_valid in evaluate_column(
        texts, json_text.is_valid_object(col("text"))
    ):
        assert is_valid == (plain.read(text) is not None), text


def test_extract_numbers_distinguishes_missing_from_invalid_values(texts):
    for text, numbers in evaluate_column(
        texts, json_text.extract_numbers(col("text"), KEYS)
    ):
        payload = plain.read(text)
        assert (numbers is None) == (payload is None), text
        for key, actual in zip(KEYS, numbers or []):
            assert (actual is None) == (payload.get(key) is None), text
            assert (
                actual if actual is not None and math.isfinite(actual) else None
            ) == plain.number(payload.get(key))


def test_duplicate_keys_are_counted_once_and_typed_by_last_value(texts):
    type_names = {
        type(None): "null",
        bool: "boolean",
        int: "number",
        float: "number",
        str: "string",
    }
    type_names |= {list: "array", dict: "object"}
    texts = texts.withColumn("readable", json_text.object_or_empty(col("text")))
    text = col("readable")
    result_columns = {
        "n": json_text.count_keys(text),
        "types": json_text.typed_keys(text),
        "types_of_shape": json_text.typed_keys(json_text.shape(text)),
    }
    for row in records(texts.withColumns(result_columns)):
        payload = plain.read(row["text"]) or {}
        actual = sorted((entry["key"], entry["type"]) for entry in row["types"])
        assert actual == sorted(
            (key, type_names[type(value)]) for key, value in payload.items()
        )
        assert (row["n"], row["types_of_shape"]) == (len(payload), row["types"])


def test_sanitize_nulls_only_non_finite_values(texts):
    for row in records(
        sanitize_payloads_with_count(texts.withColumn("info_json", col("text")))
    ):
        assert (
            plain.parse_strict_json(row["info_json"]),
            row["n_nulled"],
        ) == plain.sanitize_payload(row["text"]), row["text"]


def test_sanitize_is_idempotent(texts):
    sanitized = texts.select(sanitizing.sanitize(col("text")).alias("text"))
    for row in records(
        sanitize_payloads_with_count(sanitized.withColumn("info_json", col("text")))
    ):
        assert (row["info_json"], row["n_nulled"]) == (row["text"], 0)
