"""Small synthetic test corpora and pure-Python helpers for verifying results."""

import random
import re

import duckdb

from tests.builders import make_df

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "one",
    "  two\x0b\x0cwords \n",
    "no break space 　 wide\x85next\x1cunit",
    "Straße İ ΟΔΟΣ é ́ 🙂 漢字 \x00 ﻿",
    "it's 1,234 <|endoftext|> x<|endoftext|>y\n\n  indented\n\n\nend ",
    "z" * 3000,
]


def vocabulary(seed, syllables="ka lo mi ne su ra ti ve on el", size=400):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(size)
    ]


WORDS = vocabulary(0)


def generate_text(rng, num_words, words=WORDS):
    return " ".join(rng.choices(words, k=num_words))


def mutate_text(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"changed{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows, clashing=()):
    """Build a multi-partition DataFrame of `(doc_id, text)` rows, with an extra column per name in `clashing`."""
    extra_cols = [f"'extra' AS `{name}`" for name in clashing]
    return make_df(spark, DOCS_SCHEMA, rows).repartition(3).selectExpr("*", *extra_cols)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component, using label propagation."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def fetch_sql_rows(sql, data_dir, table="documents"):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).fetchall()
