"""Small synthetic test corpora generated from random syllables."""

import random
import re
import string
from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.operators.frames import literal_table

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "count",
    "score",
    "learn",
    "n_tokens",
    "position",
    "row",
    "size",
    "language",
    "docs",
)

SYLLABLES = {
    "aa": "ka lo mi ra tu ne so vi pa".split(),
    "bb": "sch ung ein ter keit zw öl pf ich".split(),
    "cc": "да ко ли ша ну ме жи вы".split(),
}

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random text. Texts from different seeds share no long word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, every: int, prefix: str = "x") -> str:
    """Replace one word in ``every`` with a numbered placeholder."""
    return " ".join(
        f"{prefix}{i}" if i % every == every // 2 else word
        for i, word in enumerate(text.split())
    )


EDGE_CASE_TEXTS = {
    -7: generate_text(900, 30),
    900: None,
    901: "",
    902: "",
    903: " \t\r\n\x0b\x0c",
    904: "One",
    905: "oNE",
    906: "two\twords",
    907: "É é ß \x00 \x1c 🏊 漢字 <|endoftext|> it's",
    908: "12 345 !!!",
    909: "y" * 3000,
    2**40: generate_text(901, 30_000),
}


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from an id-to-text mapping or from tuples in ``DOCUMENTS`` column order.

    Missing trailing fields are filled with nulls.
    """
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return literal_table(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS
    )


def make_dirty_docs(docs: DataFrame, repeat: Iterable[int] = ()) -> DataFrame:
    """Add conflicting columns, a row with a null id, and duplicates of the ids in ``repeat``."""
    null_id_df = documents(docs.sparkSession, [(None, "nameless row")])
    dirty_df = docs.union(null_id_df).union(
        docs.filter(F.col("doc_id").isin(list(repeat)))
    )
    return dirty_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return re.findall(pattern, (text or "").translate(_LOWER))


def get_shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    """Return the distinct word shingles. A non-blank text under ``size`` words is one shingle."""
    words = split_words(text)
    n_shingles = max(len(words) - size + 1, bool(words))
    return {tuple(words[i : i + size]) for i in range(n_shingles)}


def brute_force_components(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Find connected components by all-pairs Jaccard similarity.

    Return (doc_id, shingle count, lowest id in the component, degree) for each document.
    """
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            degrees[a] += 1
            degrees[b] += 1
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    )
