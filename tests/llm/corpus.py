"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "all",
    "copies",
    "count",
    "digest",
    "draw",
    "fingerprint",
    "first",
    "host",
    "length",
    "n",
    "n_lines",
    "position",
    "rank",
    "root",
    "score",
    "shard",
    "size",
    "target",
    "term",
    "text_hash",
    "words",
    "_salt",
    "_slice",
    "a.b",
]


def documents(spark, rows, schema="doc_id bigint, text string", num_partitions=3):
    return spark.createDataFrame(list(rows), schema).coalesce(num_partitions)


def with_conflicting_columns(df):
    """Add a string column for each conflicting name, plus a map column, which Spark cannot hash or compare."""
    extra_columns = {name: lit(f"mine: {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(
        extra_columns | {"tags": create_map(lit("kind"), lit("test"))}
    )


def assert_columns_pass_through(result_df, but=()):
    rows = result_df.collect()
    assert rows
    for row in rows:
        assert all(
            row[name] == f"mine: {name}"
            for name in CONFLICTING_COLUMN_NAMES
            if name not in but
        )
        assert row["tags"] == {"kind": "test"}
    assert len(set(result_df.columns)) == len(result_df.columns)


def generate_prose(
    seed,
    n_words,
    syllables=("ta", "ri", "mon", "el", "su", "ka", "or", "ve", "lin", "do"),
):
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
