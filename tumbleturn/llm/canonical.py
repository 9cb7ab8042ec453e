"""Canonicalise text by replacing numbers, names, units and pronouns with typed placeholders.

Tokens are classified independently, so a passage produces the same template in any context.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PLACEHOLDER = "<name>"

# Words, single kana and Han characters, numbers such as 1,250.5, and currency and percent signs.
_CJK_RANGE = r"\x{3040}-\x{9FFF}"
_TOKEN = "|".join(
    (
        r"[\p{L}\p{M}&&[^" + _CJK_RANGE + "]]+",
        r"\d+(?:[.,]\d+){0,6}",
        "[" + _CJK_RANGE + r"\p{N}\p{Sc}%]",
    )
)

# Vocabulary for each placeholder. Numerals and capitalised names are detected separately.
SLOT_WORDS = {
    "<number>": """zero one two three four five six seven eight nine ten eleven twelve thirteen
        fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
        eighty ninety hundred thousand million billion dozen half twice""",
    "<unit>": """$ € £ ¥ % percent dollar dollars euro euros cent cents mm cm km meter meters metre
        metres kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
        mph mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons ml liter liters
        litre litres cup cups gallon gallons second seconds minute minutes hour hours day days week
        weeks month months year years degree degrees""",
    "<pronoun>": "he she him his her hers himself herself",
}

# Common sentence-initial words that are not treated as names when capitalised.
SENTENCE_OPENERS = """a an the this that these those there it they we you each every all if when
    while after before then and but so in on at of for from to by with how what which who where why
    is are was were do does did can find"""


def tokens(text: Column | str) -> Column:
    """Tokenise text, preserving case and dropping punctuation and whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def value(token: Column) -> Column:
    """Case-fold a token. Upper case is safer than lower case because it maps ß to SS."""
    return F.upper(token)


def canonicalise_token(token: Column, names: bool = True) -> Column:
    """Return the placeholder for a token, or its case-folded :func:`value` if none applies.

    With ``names=False``, name detection is disabled, as if the text were all in one case.
    """
    slot_words = {slot: words.upper().split() for slot, words in SLOT_WORDS.items()}
    vocab = [
        word for words in slot_words.values() for word in words
    ] + SENTENCE_OPENERS.upper().split()
    slot_exprs = [
        F.when(value(token).isin(words), slot) for slot, words in slot_words.items()
    ]

    first_char_code = F.ascii(token)
    is_capitalised = ~first_char_code.between(ord("a"), ord("z")) & token.rlike(
        r"^\p{Lu}\p{Ll}"
    )
    return (
        F.when(first_char_code.between(ord("0"), ord("9")), "<number>")
        .when(value(token).isin(vocab), F.coalesce(*slot_exprs, value(token)))
        .when(is_capitalised & F.lit(names), NAME_PLACEHOLDER)
        .otherwise(value(token))
    )


def is_slot(canonical_token: Column) -> Column:
    """Return whether a result of :func:`canonicalise_token` is a placeholder."""
    return canonical_token.startswith("<")
