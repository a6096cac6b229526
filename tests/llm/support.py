"""Synthetic corpora for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row_key text_hash found finding first verdict spans size count words score held_out toxic kept".split()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, n_words):
    """Generate synthetic sentences. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pé ra so tü vi wa ze bo da fi gu ña".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + ("." if index % 9 == 8 or index == n_words - 1 else "")
        for index, word in enumerate(words)
    )


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering nulls, blanks, duplicate rows and ids, unusual characters, periodic and very long texts."""
    text = generate_text("odd", 80)
    return [
        (-5, text),
        (1001, None),
        (1002, ""),
        (1003, " \t\n\x0b\x0c\r "),
        (1004, text),
        (1004, text),
        (1005, generate_text("twin", 70)),
        (1005, generate_text("twin", 70) + " " + generate_text("other twin", 70)),
        (1006, generate_text("repeated", 60)),
        (1006, generate_text("repeated", 60)),
        (None, text),
        (None, generate_text("no id", 60)),
        (None, None),
        (1007, "Two Words"),
        (1008, "two\u00a0words \x00 \x1c İß 漢字 🙂🙂 <|endoftext|> ▁ don't  \n\n x"),
        (1009, "two  words\n"),
        (1010, "ab " * 3000),
        (1011, "ab " * 40 + generate_text("between", 20) + " ab" * 500),
        (1012, "z" * 5000),
        (2**62, generate_text("long", 30_000) + " " + text),
    ]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' own columns."""
    docs = create_df(spark, rows, "doc_id long, text string").repartition(3, "doc_id")
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})


def read_sample_rows(sf_dir, table="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{sf_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
