"""Column expressions for the features that distinguish credentials from false positives.

They read a finding's ``value``, the text ``before`` and ``after`` it, and the ``path`` of its file.
"""

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that indicate credentials, and keywords that indicate digests, identifiers and samples.
CREDENTIAL_WORDS = """
    apikey auth authorization bearer credential credentials key pass passphrase passwd password
    private pwd secret token""".split()
HARMLESS_WORDS = """
    checksum commit digest dummy etag example fake fingerprint guid hash id integrity md revision
    sample sha test uuid version""".split()
# Words commonly used in credential placeholders.
PLACEHOLDER_WORDS = """
    access api change default enter env environ here insert placeholder redacted replace todo value
    your""".split()
# Path keywords for config files, and for tests, documentation and generated files.
SETTINGS_PATH_WORDS = (
    "conf config credentials deploy env ini prod properties settings yaml".split()
)
HARMLESS_PATH_WORDS = (
    "doc docs example examples fixtures lock mock readme spec test tests".split()
)

# Patterns for character classes and for transitions between adjacent characters.
_RATE_PATTERNS = {
    "digit_share": "[0-9]",
    "upper_share": "[A-Z]",
    "symbol_share": "[^A-Za-z0-9]",
    "class_changes": "[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++",
    "repeats": r"(.)(?=\1)",
    "consonant_pairs": "(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])",
}


def secret_features(dictionary: Iterable[str]) -> dict[str, Column]:
    """Return feature columns by name. ``dictionary`` holds lowercase corpus-language words."""
    length = F.greatest(F.length("value"), F.lit(1))
    vocabulary = sorted(
        {*dictionary, *CREDENTIAL_WORDS, *HARMLESS_WORDS, *PLACEHOLDER_WORDS}
    )
    unmatched_chars = F.regexp_replace(
        F.lower("value"), longest_word_pattern(vocabulary), ""
    )
    before, after, path = (
        extract_words(F.col(name)) for name in ("before", "after", "path")
    )
    context_words = {
        "nearest": F.slice(before, -1, 1),
        "before": before,
        "after": after,
    }
    features = {
        "length": length,
        **{
            name: F.regexp_count("value", F.lit(regex)) / length
            for name, regex in _RATE_PATTERNS.items()
        },
        "dictionary_coverage": 1 - F.length(unmatched_chars) / length,
        "settings_path": _count_matching_words(SETTINGS_PATH_WORDS, path),
        "harmless_path": _count_matching_words(HARMLESS_PATH_WORDS, path),
        "assigned": F.col("before").rlike(r"""[=:]\s*["']?$"""),
    }
    for name, words in context_words.items():
        features[f"credential_{name}"] = _count_matching_words(CREDENTIAL_WORDS, words)
        features[f"harmless_{name}"] = _count_matching_words(HARMLESS_WORDS, words)
    return {name: feature.cast("double") for name, feature in features.items()}


def extract_words(text: Column) -> Column:
    """Extract lowercase alphabetic words, splitting on camelCase boundaries."""
    spaced_text = F.regexp_replace(text, "(?<=[a-z])(?=[A-Z])", " ")
    return F.regexp_extract_all(F.lower(spaced_text), F.lit("[a-z]+"), 0)


def longest_word_pattern(words: Sequence[str]) -> str:
    """Build a longest-match regex from sorted words, structured as a trie to limit backtracking."""
    branches = [
        first_char + longest_word_pattern([word[1:] for word in group])
        for first_char, group in groupby(filter(None, words), lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)}){'?' if '' in words else ''}" if branches else ""


def _count_matching_words(keywords: list[str], words: Column) -> Column:
    return F.size(F.array_intersect(words, F.lit(keywords)))
