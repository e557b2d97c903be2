"""Small corpus tables for the job tests. All texts, insults and credentials are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpora import generate_text

LANGUAGES = {"ka": "ka lo mi ne su tra".split(), "ro": "жа ро ми ñé ß 中".split()}


def write_tables(output_dir):
    """Write ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet."""
    rng, ids = random.Random(0), range(400)
    items = [generate_text(rng, rng.randint(3, 30)) for _ in range(20)]
    suffixes = [
        *[""] * 9,
        "\nAll rights reserved",
        "\ntoken=madeup123",
        " CC BY 4.0",
        *items[:3],
    ]
    langs = rng.choices(list(LANGUAGES), k=len(ids))
    texts = [
        f"{generate_text(rng, 60, LANGUAGES[lang])} {rng.choice(suffixes)}"
        for lang in langs
    ]
    texts = [text + " you idiot" * (i % 4 == 0) for i, text in enumerate(texts)]
    texts[1:4], langs[1:4] = [None, texts[6], f"{texts[7]} ka"], [None, *langs[6:8]]
    vectors = [
        None,
        [0.5],
        *([rng.gauss(i % 5, 1) for _ in range(64)] for i in ids[2:]),
    ]
    tables = {
        "documents": {"doc_id": ids, "text": texts, "lang": langs},
        "labels": {"doc_id": ids, "toxic": [int(i % 4 == 0) for i in ids]},
        "benchmark": {"item_id": range(len(items)), "text": items},
        "pages": {
            "page_id": ids,
            "url": [f"http://example.com/{i}" for i in ids],
            "html": texts,
        },
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{output_dir}/{name}.parquet")
