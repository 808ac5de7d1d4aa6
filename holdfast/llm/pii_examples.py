"""Generate synthetic training data for the PII classifier when no annotations are available.

Synthetic PII values and non-PII lookalikes (hard negatives) are injected into corpus passages.
Real annotations use the same schema and can be unioned with these examples.
"""

import string
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.literals import create_small_dataframe
from holdfast.llm.batches import Columns, flat_map_texts
from holdfast.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    extract_digits,
    iban_remainder,
    passes_luhn,
)
from holdfast.session import materialize

ANNOTATED_SCHEMA = {
    "text": "string",
    "spans": "array<struct<kind: string, start: bigint, end: bigint>>",
}

N_EXAMPLES = 6000
PASSAGE_CHARS = 120
SEED = 42

# Possible values for each placeholder in the templates below. "&" is an integer from 0 to 255.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "23456789",
    "~": "0123456789abcdef",
    "?": string.ascii_lowercase,
    "!": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
    "&": [str(number) for number in range(256)],
}

# Formats that are PII unless preceded by a non-PII keyword.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("????.?????@?????.com", "?????##@????.??", "???é?@????.org", "????@?ü???.de"),
        *("????? [at] ????? [dot] com", "????(at)?????(dot)??", "???.???[at]????.org"),
        "?????? @ ?????.com",
    ),
    "ip": (
        *(
            "&.&.&.&",
            "&[.]&[.]&[.]&",
            "&.&.&[.]&",
            "2001:~~~::~~~~:~",
            "fe80::~~~~:~~~~:~~~:~~~~",
        ),
        "2~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        *(
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
        ),
        "3### ###### #####",
    ),
    "phone": (
        *("+1 (%##) ###-####", "+%# ## #### ####", "+%#%#########", "(%##) ###-####"),
        *(
            "%##-###-####",
            "%##.###.####",
            "0% ## ## ## ##",
            "0%# #### ####",
            "0%## #######",
        ),
    ),
    "national_id": ("1##-%#-####", "4##-%#-####", "5##-#%-####", "2## %# ####"),
    "iban": (
        *("DE00 #### #### #### #### ##", "ES00 #### #### #### #### ####"),
        *(
            "GB00!!!!##############",
            "FR00#######################",
            "NL00 !!!! #### #### ##",
        ),
    ),
    "secret": ("??_????_" + "*" * 24, "???_" + "*" * 36, "*" * 32, "*" * 48),
}

# Formats that are PII only when preceded by a PII keyword.
_AMBIGUOUS_TEMPLATES = {
    "phone": ("%#########", "%##-####", "%## ### ###", "0##########"),
    "national_id": ("3##%#####",),
    "secret": ("~" * 32, "~" * 40, "~" * 64, "!" * 20, "!" * 40),
}

# Dates, times, amounts, numeric tables, versions, product numbers and file names.
_NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/2#/19##",
        "20##-0%-2# 1#:3#:4#",
        "1#:2#:5#",
        "19##-20##",
    ),
    *(
        "% ### ###",
        "%#.###.###",
        "%## ### ###",
        "$%######.##",
        "%.########",
        "-%#.######",
    ),
    *(
        "19## 19## 20## 20##",
        "& & & & &",
        "% % % % % % % %",
        "%#.# %#.# %#.#",
        "%######",
    ),
    *(
        "1#.0.%####.%###",
        "%.#.#.%###",
        "????@%.#.#",
        "?????@latest",
        "% @ %#.##",
        "???? @????",
    ),
    *("978-#-###-#####-#", "978##########", "17########", "17###########", "%###/20##"),
    *("~~~~~~~~-~~~~-4~~~-a~~~-~~~~~~~~~~~~", "?????_????_20##_?????_v%"),
    *(
        "???-?????-????-???-20##",
        "%###################",
        "10.####/????.20##.######",
        "~~:~~:~~",
    ),
)

_KEYWORD_SEPARATORS = (" ", ": ", " is ", " no. ", " = ", "=", ' = "', ": '")


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = N_EXAMPLES, seed: int = SEED
) -> DataFrame:
    """Return up to ``n_examples`` rows of ``text`` and ``spans``; a null kind marks a non-PII span.

    Passages are sampled from the documents with the smallest hashes, so row order does not matter.
    They are reused if the corpus is small. A corpus with no text falls back to an empty passage.
    """
    start_expr = f"1 + int(pmod(key, greatest(length(text) - {PASSAGE_CHARS}, 1)))"
    # Prefilter by hash; otherwise every task sends its local top-k rows to the single merge task.
    sample_fraction = 2 * n_examples / max(docs.count(), 1)
    passages = materialize(
        docs.filter("text IS NOT NULL")
        .select("text", F.xxhash64(F.lit(seed), "text").alias("key"))
        .filter(F.col("key") / 2.0**64 + 0.5 <= sample_fraction)
        .selectExpr("key", f"substring(text, {start_expr}, {PASSAGE_CHARS}) AS text")
        .distinct()
        .orderBy("key", "text")
        .limit(n_examples - 1)
        .select("text")
        .union(create_small_dataframe(docs.sparkSession, [[""]], {"text": "string"}))
        .distinct(),
        "passages",
    )
    inject_values = partial(
        _inject_synthetic_values, n_each=n_examples // passages.count(), seed=seed
    )
    return flat_map_texts(passages, inject_values, ANNOTATED_SCHEMA)


def _inject_synthetic_values(
    passages: pa.Array, n_each: int, seed: int
) -> tuple[np.ndarray, Columns]:
    texts, spans = [], []
    for passage in passages.to_pylist():
        rng = Random(f"{seed} {passage}")
        words = passage.split(" ")
        for _ in range(n_each):
            insert_at = rng.randint(0, len(words))
            text = " ".join(words[:insert_at])
            injected_spans = []
            # Sometimes inject adjacent values, as found in lists and tables.
            for _ in range(rng.choice([1, 1, 1, 2])):
                kind, value, keywords = _generate_synthetic_value(rng)
                prefix = (
                    rng.choice(keywords) + rng.choice(_KEYWORD_SEPARATORS)
                    if keywords
                    else ""
                )
                text += " " + rng.choice([prefix, prefix.capitalize()])
                injected_spans.append(Span(kind, len(text), len(text) + len(value)))
                text += value + rng.choice(["", "", "", *'.,"'])
            texts.append(" ".join([text, *words[insert_at:]]))
            spans.append(injected_spans)
    return np.repeat(np.arange(len(passages)), n_each), {"text": texts, "spans": spans}


def _generate_synthetic_value(rng: Random) -> tuple[str | None, str, tuple[str, ...]]:
    """Return a kind (None for non-PII), a random value, and the keywords to pick a prefix from."""
    templates = rng.choices(
        [_UNAMBIGUOUS_TEMPLATES, _AMBIGUOUS_TEMPLATES, {None: _NON_PII_TEMPLATES}],
        weights=[5, 2, 4],
    )[0]
    kind = rng.choice(list(templates))
    template = rng.choice(templates[kind])
    value = "".join(
        rng.choice(_PLACEHOLDER_CHARSETS.get(char, char)) for char in template
    )
    # Fix the check digit for only half of the cards: a mistyped number can still identify its owner.
    if kind == "card" and rng.random() < 0.5:
        variants = (value[:-1] + digit for digit in string.digits)
        value = next(
            number for number in variants if passes_luhn(extract_digits(number))
        )
    if kind == "iban":
        value = (
            f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02d}{value[4:]}"
        )

    with_keyword = (kind, value, PII_KEYWORDS.get(kind, ()))
    without_keyword = (kind if templates is _UNAMBIGUOUS_TEMPLATES else None, value, ())
    hard_negative = (None, value, NON_PII_KEYWORDS)
    allow_negative = kind not in ("email", "iban")
    return rng.choices(
        [with_keyword, without_keyword, hard_negative], weights=[2, 2, allow_negative]
    )[0]
