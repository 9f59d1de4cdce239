"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql.functions import lit

from leafstack.sources.tables import create_literal_df

# Synthetic texts covering unusual whitespace, combining accents, non-Latin scripts, emoji and special-token markers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "It's HERE,isn't it?  They'll've 12,345.67 -- U.S.A. a-. 'S",
    "Cafe\u0301 J\u030c E\u0301tude ΟΔΥΣΣΕΥΣ İstanbul straße ǅ ﬁn \u0301a",
    "no\u00a0break\u2003wide\u0085next\x1cfile\x00nul\u200bzero",
    "漢字かな交じり文。한국어 ٣٤ عربى 🌿🌿 👩\u200d🌾",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|<|endoftext|>.",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!!!!!!!!!! </w> hahahahahahahaha",
]
# Names that collide with intermediate or output columns, or that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "version score ids start line lines size digest removed spans cut row tokens n_words n_lines n_removed "
    "component_id fingerprint position label a.b _carried_2"
).split()


def generate_text(seed, num_words, vocab_size=5000):
    """Generate a string of random words, deterministic for a given seed."""
    randrange = random.Random(seed).randrange
    return " ".join(f"w{randrange(vocab_size)}" for _ in range(num_words))


def documents(spark, rows, num_partitions=3):
    """Create a (doc_id, text) DataFrame. Texts without an ID use their zero-based index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_literal_df(
        spark, rows_with_ids, "doc_id long, text string"
    ).repartition(num_partitions)


def make_edge_case_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row, a duplicate ID and null IDs."""
    long_text = "\n".join(generate_text(line, 1000) for line in range(150))
    duplicate_text = generate_text("twice", 30)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, duplicate_text),
        (21, duplicate_text),
        (21, "other"),
        (None, duplicate_text),
        (None, None),
    ]


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def sort_rows(rows):
    """Convert a DataFrame or an iterable of rows to a deterministically sorted list of tuples."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component. The first two items of each edge are its endpoints."""
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b, *_ in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
