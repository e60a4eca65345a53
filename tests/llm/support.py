"""Helpers for building synthetic test documents. None of the text is real prose."""

import random

from callsift.llm.corpus import SCHEMAS

SYLLABLES = {
    "en": "th he in er an re on at ing ed ly the".split(),
    "de": "sch ei ung ch ver keit ü zu pf ach ge der".split(),
    "ru": "ст но то на ен ов ни ра во ко ро что".split(),
}


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)
    lengths = rng.choices((1, 2, 3, 4), (3, 2, 3, 2), k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang) tuples."""
    full_rows = [
        (doc_id, text, *(lang or ["en"]), None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(3)


def collect_by_id(df):
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
