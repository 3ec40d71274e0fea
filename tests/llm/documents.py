"""Small synthetic corpora for testing the text operators."""

import random
import string

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    row_key document _document _profile digest content salt members kept keep_id group_size size spans score predicted
    statistics label quality tokens topic probability sampled _level_0 start data shard item_id hash place n_tokens
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va wé zi ña ör".split()


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def random_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_prose(seed, num_words):
    """Generate text from random synthetic words, nine per sentence."""
    words = random_words(seed, num_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def edge_case_rows():
    """Return rows with null and duplicate IDs, and null, empty, whitespace-only, Unicode and very long texts.

    Non-null IDs are negative or very large.
    """
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n\x0b\x0c\r "),
        (-4, "one"),
        (-5, "İstanbul STRASSE straße    x 😀 漢字かな é \x00 zero"),
        (-6, random_prose("repeated", 80)),
        (-6, random_prose("repeated", 80)),
        (-7, random_prose("one of two", 70)),
        (-7, random_prose("other of two", 70)),
        (None, random_prose("no id", 60)),
        (None, None),
        (2**62, random_prose("long", 200_000)),
    ]


def make_documents_df(spark, rows, partitions=3):
    """Build a DataFrame from `(doc_id, text[, lang[, source]])` rows, with a dummy column for each conflicting name."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["junk"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)
