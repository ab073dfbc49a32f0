"""Small synthetic corpora for the tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LONG_TEXT = " ".join(f"w{number * number % 9973}" for number in range(30_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "two WORDS",
    "ÉCOLE école\u00a0mañana 東京 🙂 \u2003 e\u0301",
    "a\x00b \x1f c",
    "x" * 5_000,
    "same line\nsame line\n\n \nsame line\r\n",
    "la " * 300,
]


def generate_text(rng, num_words, vocabulary=5_000):
    """Generate random text with word frequencies skewed towards low word IDs."""
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(num_words))


def replace_random_words(rng, text, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(50)}"
    return " ".join(words)


def random_texts(count, word_count_range, vocabulary=5_000, seed=1):
    rng = random.Random(seed)
    return [
        generate_text(rng, rng.randint(*word_count_range), vocabulary)
        for _ in range(count)
    ]


def create_documents_df(spark, texts, num_partitions=3):
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        num_partitions
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
