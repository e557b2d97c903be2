"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re
import string
from collections import Counter

from clustermill.llm.documents import WORD_PATTERN
from clustermill.session import create_small_df

LONG_TEXT = "\n".join(
    f"Line {i} of a very long text, word{i % 977} and more" for i in range(9_000)
)

# Nulls, blank and very long texts, a duplicate row, a duplicate ID, and unusual characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (None, "a text without an id"),
    (None, None),
    (4, "Said twice,\nword for word."),
    (4, "Said twice,\nword for word."),
    (4, "The same id with another text"),
    (-(2**63), "ÉCOLE İstanbul ΟΔΟΣ straße K 😀 中文\x00end\x1c\x85 x"),
    (2**63 - 1, LONG_TEXT),
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    """row fields _fields results found doc_key position line words node root shard slot
    key_hash tie number first label features probability score predicted raw_score fingerprint
    token_ids n_tokens secrets hit_spans item_ids n_words n_lines n_dropped lang_pred
    data rate""".split()
)

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``. Texts without an ID use their row index."""
    pairs = (row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows))
    return create_small_df(spark, pairs, "doc_id bigint, text string")


def with_conflicting_columns(df):
    """Add columns whose names may collide with operator columns, all set to the sentinel ``mine``."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "dotted.name"))
    )


def assert_only_replaced(result_df, *columns):
    """Assert that, of those added by ``with_conflicting_columns``, exactly ``columns`` changed."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first()
    changed = {
        name for name in (*CONFLICTING_COLUMNS, "dotted.name") if row[name] != "mine"
    }
    assert changed == set(columns) & set(CONFLICTING_COLUMNS)


def to_multiset(rows):
    """Return the rows of a DataFrame or iterable as a multiset."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(WORD_PATTERN, lower(text))


def generate_text(
    rng: random.Random, n_words, syllables="ka lo mi ne su ta re vo pi du".split()
):
    """Generate ``n_words`` words of two to four random syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value
