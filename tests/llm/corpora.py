"""Small synthetic corpora for tests."""

import random

from tests.helpers import make_df, records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "x",
    "É É é\x00\x1f\u00a0\u2028𝄞",
    "İSTANBUL ǅ ß",
]

# Names of the intermediate columns that the operators use.
INTERNAL_COLUMN_NAMES = (
    "doc row doc_key hits hash position cut best found shard dropped size a.b".split()
)


def documents(spark, texts, ids=None):
    """Build a documents DataFrame from ``texts``. Ids default to the list indexes."""
    rows = zip(range(len(texts)) if ids is None else ids, texts)
    return make_df(spark, "doc_id long, text string", list(rows)).repartition(3)


def results(df, *columns):
    """Collect the given columns as tuples, ordered by id and text."""
    return [
        tuple(row[name] for name in columns) for row in records(df, "doc_id", "text")
    ]


def make_random_text(seed, n_words, vocabulary=5000):
    """Generate a text of random words of varying length."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{word_id}" + "é" * (word_id % 7) for word_id in word_ids)


def apply_random_edits(text, seed, n_edits):
    """Return ``text`` with random words replaced, removed or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"new{rng.randrange(3)}"], [], [words[i]] * 2])
    return " ".join(words)


def make_texts_with_duplicates(seed, count):
    """Generate exact and near duplicates, shared passages of varying length and periodic texts."""
    rng = random.Random(seed)
    source_words = make_random_text(seed, 400).split(" ")
    texts = []
    for i in range(count):
        start = rng.randrange(len(source_words))
        passage = " ".join(source_words[start : start + rng.randrange(10, 70)])
        padding = [
            make_random_text(f"{seed}.{i}.{side}", rng.randrange(40)) for side in "ab"
        ]
        texts.append(
            rng.choice([" ", "\n", " \t "]).join([padding[0], passage, padding[1]])
        )
    original = make_random_text(f"{seed}.whole", 300)
    return [
        *texts,
        original,
        original,
        apply_random_edits(original, seed, 3),
        "ab " * 200,
        "z" * 450,
        *EDGE_CASE_TEXTS,
    ]
