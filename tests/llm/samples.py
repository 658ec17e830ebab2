"""Small test corpora. All texts, addresses, numbers and credentials are synthetic."""

import random
import string
from collections import Counter

from pyspark.sql import functions as F

from rxlake.sources.literals import create_local_dataframe

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = [
    "key",
    "document",
    "spans",
    "label",
    "score",
    "size",
    "digest",
    "node",
    "_salt",
    "new",
]


def random_words(seed, num_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]


def random_text(seed, num_words=100):
    return " ".join(random_words(seed, num_words))


def documents(spark, rows, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from plain texts with IDs from 0."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_local_dataframe(spark, pairs, "doc_id long, text string").repartition(
        partitions
    )


def with_clashing_columns(df, columns=CLASHING_COLUMNS):
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in columns}
    )


def collect_multiset(df, *columns):
    """Collect the given columns (default: all) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
