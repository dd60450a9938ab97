"""Default training data for the detector: sentences with synthetic PII and hard negatives.

All values are random. In a format, `#` is a digit, `N` a digit from 2 to 9, `x` a hexadecimal digit,
`U` an uppercase letter, `*` a letter or digit, and `W` a word. Prefer real annotated texts when available.
"""

import string
from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grainhouse.llm.pii.patterns import is_card

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)

_WORDS = "anna ben carla dev info office post river stone maple the of and with some here was for very item".split()
_DATE_FORMATS = [
    "19##-0N-1#",
    "1#/0N/19##",
    "0N.1#.200#",
    "N/1#/##",
    "1# March 19##",
    "June N, 19##",
    "200#-1#-2#",
]
_HASH_FORMATS = ["x" * 32, "x" * 40, "x" * 64]
_KEY_FORMATS = ["*#" * 12, "**#*" * 10, "U#" * 20]

# (kind, value formats, prefix phrases). An empty prefix means the format is identifiable without context.
_PII_TEMPLATES = [
    (
        "email",
        ["W.W@W.com", "W##@W.W.org", "Wé@Wü.de", "W @ W.net"],
        ["", "", "email", "contact:"],
    ),
    (
        "email",
        ["W [at] W [dot] com", "W(at)W.org", "W.W at W dot net", "W[at]W[dot]io"],
        ["", "write to", "mail:"],
    ),
    (
        "ip",
        ["1##.N#.#.1##", "N#.1##.N#.N#", "2001:db8:xxxx::xxx", ":".join(["xxxx"] * 8)],
        ["", "", "IP", "client"],
    ),
    (
        "card",
        ["4### #### #### ####", "5###-####-####-####", "4###.####.####.####"],
        ["", "", "card", "Visa:"],
    ),
    (
        "card",
        ["N" + "#" * 15, "37## ###### #####"],
        ["", "credit card number", "card:"],
    ),
    ("phone", ["(N##) N##-####", "N##-N##-####", "N##.N##.####"], ["", "call"]),
    ("phone", ["+N# ## #### ####", "+1 (N##) N##-####"], ["", "call"]),
    (
        "phone",
        ["0N## ######", "0N ## ## ## ##", "0N#/#######", "N#########", "N##-####"],
        ["Tel.", "phone:", "fax"],
    ),
    (
        "phone",
        ["N## N## ####", "0N# #### ####", "00N# ### #######"],
        ["call us on", "mobile number is", "phone"],
    ),
    (
        "ssn",
        ["1##-N#-N###", "4##-N#-N###", "5##-#N-###N"],
        ["", "SSN", "social security number:"],
    ),
    ("ssn", ["2########", "3## ## ####"], ["SSN:", "social security no."]),
    (
        "iban",
        ["DE## #### #### #### #### ##", "GB##UUUU##############", "FR" + "#" * 25],
        ["", "IBAN", "account:"],
    ),
    (
        "secret",
        ["AKIA" + "U#UU" * 4, "ghp_" + "*" * 35 + "#", "sk_live_#" + "*" * 23],
        ["", "key:"],
    ),
    (
        "secret",
        [*_HASH_FORMATS, *_KEY_FORMATS],
        ['token = "', "api_key=", "secret: '", "Bearer", "password"],
    ),
    ("birthdate", _DATE_FORMATS, ["born", "born on", "date of birth:", "DOB"]),
]
_NON_PII_TEMPLATES = [
    (_DATE_FORMATS, ["", "", "published", "updated on", "due:"]),
    (
        ["#" * length for length in range(7, 21)],
        ["", "", "order", "ref:", "tracking no.", "timestamp ="],
    ),
    (
        ["N##-N##-####", "###-##-####", "#### #### #### ####"],
        ["part", "serial:", "invoice", "SKU"],
    ),
    (
        [
            "978-#-###-#####-#",
            "N ### ###",
            "N# ### ### ###",
            "N.###.###",
            "#.########",
            "19##-20##",
        ],
        ["", "total"],
    ),
    (["## ## ## ## ##", "19## 19## 20## 20##", "# # # # # # # #"], [""]),
    (["20##-0N-1# 1#:##", "1#:##:##", "N##.N#.9##.#"], [""]),
    (["N.#.#.##", "1#.#.###.#"], ["version", "build", "section"]),
    (
        [*_HASH_FORMATS, "xxxxxxxx-xxxx-xxxx-xxxx-xxxxxxxxxxxx", "**#*" * 8],
        ["", "commit", "checksum:", 'sha = "'],
    ),
    (["W/W/20##/W-W-W-W", "W_W_W_W_W_##", "UU## #### #### ##"], [""]),
    (["W@2x.png", "W@1.#.##", "W at W.W #", "W at N.##"], [""]),
]
_SUFFIXES = ["", "", "", ".", ",", '"', "!", ")", "\n", " 12/29", " (2)"]


def generate_annotated_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` sentences annotated with PII `spans`. About half are hard negatives with no spans."""
    rng = Random(seed)
    examples = [
        _generate_positive_example(rng) if i % 2 else _generate_negative_example(rng)
        for i in range(count)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples), ANNOTATED_SCHEMA)


def _generate_positive_example(rng: Random) -> dict:
    kind, formats, prefixes = rng.choice(_PII_TEMPLATES)
    value = _fill_format(rng.choice(formats), rng, is_card if kind == "card" else bool)
    if kind == "iban":
        numeric_iban = int(
            "".join(
                str(int(char, 36)) for char in value[4:].replace(" ", "") + value[:2]
            )
        )
        value = f"{value[:2]}{98 - 100 * numeric_iban % 97:02}{value[4:]}"
    before, after = _generate_context(rng.choice(prefixes), rng)
    return {
        "text": before + value + after,
        "spans": [{"kind": kind, "start": len(before), "end": len(before + value)}],
    }


def _generate_negative_example(rng: Random) -> dict:
    formats, prefixes = rng.choice(_NON_PII_TEMPLATES)
    before, after = _generate_context(rng.choice(prefixes), rng)
    value = _fill_format(rng.choice(formats), rng, lambda value: not is_card(value))
    return {"text": before + value + after, "spans": []}


def _fill_format(fmt: str, rng: Random, is_valid: Callable[[str], bool]) -> str:
    placeholders = {
        "#": string.digits,
        "N": string.digits[2:],
        "x": string.hexdigits[:16],
        "U": string.ascii_uppercase,
        "*": string.ascii_letters + string.digits,
        "W": _WORDS,
    }
    while True:
        value = "".join(rng.choice(placeholders.get(char, char)) for char in fmt)
        if is_valid(value):
            return value


def _generate_context(prefix: str, rng: Random) -> tuple[str, str]:
    before = " ".join(filter(None, [*rng.choices(_WORDS, k=rng.randrange(6)), prefix]))
    separator = "" if not before or before.endswith(("=", '"', "'")) else " "
    return before + separator, " ".join(
        [rng.choice(_SUFFIXES), *rng.choices(_WORDS, k=rng.randrange(5))]
    )
