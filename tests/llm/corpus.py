"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"row row_key result copies serial total size weight count node digest score rank at prediction".split(),
    *"remainder worst token_ids shard log_weight n_words toxic a.b".split(),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text(seed, num_words):
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzäé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 11))) for _ in range(num_words)
    )


def edit_words(text, *positions):
    words = text.split()
    for position in positions:
        words[position] = f"edit{positions}{position}".replace(" ", "")
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions=3):
    """Build a DataFrame from ``(doc_id, text, lang, source)`` tuples, where the last two fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row, strict=False)) for row in rows], SCHEMA
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS),
        "map('k', 1) AS tags",
    )


def make_edge_case_rows():
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and duplicate IDs."""
    duplicate_row = (6, make_text(6, 70), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n", "de", None),
        (4, "12 + 3!", "en", "books"),
        (5, make_text(5, 120_000), "en", "books"),
        duplicate_row,
        duplicate_row,
        (7, make_text(7, 80), "de", None),
        (7, make_text(77, 60), "de", "wiki"),
        (None, make_text(8, 90), "en", "wiki"),
        (None, None, None, None),
        (-9, "x" * 30_000 + " 日本語 😀 a\x00b\x0bc", "en", "web"),
        (2**63 - 1, make_text(7, 80), "de", "web"),
    ]


def to_multiset(rows):
    """Count the occurrences of each row in a DataFrame or list."""
    return Counter(map(tuple, rows if isinstance(rows, list) else rows.collect()))
