"""Synthetic training data for bootstrapping a PII tagger when no annotated data is available.

Synthetic PII and hard negatives are inserted into excerpts of the corpus. The excerpts provide
in-domain examples of ordinary text, and no real personal data is required.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tableprep.llm.expressions import column, sanitized_text
from tableprep.llm.pii import CARD_NUMBER, SPANS_SCHEMA
from tableprep.llm.pii_patterns import Span
from tableprep.llm.rows import bounded_sample

# Template syntax: <...> marks the PII span, {a|b} is a random choice and {Name} is a random name.
# {9:3} expands to three digits and {a:4-8} to four to eight lowercase letters; see _ALPHABETS.
_PII_TEMPLATES = {
    "address": (
        "<{9:1-4} {Name} {Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd}>",
        "<{9:1-3} {rue|avenue|boulevard} {Name}>",
        "<{Calle|Avenida} {Name} {9:1-3}>",
    ),
    "birth_date": (
        "{born|born on|DOB|DOB:|date of birth:|birthday:} <{9:4}-{9:2}-{9:2}>",
        "{born|born on|DOB|DOB:|date of birth:|birthday:} <{9:2}/{9:2}/{9:4}>",
    ),
    CARD_NUMBER: (
        "{card |}<{9:16}>",
        "{9:3}-{9:4} <{9:16}>",
        "{9:3}.{9:2}.{9:1}.{9:3} <{9:16}>",
        "{card |}<{9:4}-{9:4}-{9:4}-{9:4}>",
    ),
    "iban": (
        "{IBAN |IBAN: |}<{A:2}{9:18-24}>",
        "{IBAN |IBAN: |}<{A:2}{9:2} {9:4} {9:4} {9:4} {9:4} {9:2}>",
    ),
    "local_phone": (
        "{call |phone: |Tel. ||}<({9:3}) {9:3}-{9:4}>",
        "{call |phone: |Tel. ||}<{9:3}-{9:3}-{9:4}>",
        "{call |phone: |Tel. ||}<{9:3}.{9:3}.{9:4}>",
    ),
    "name": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sr.|Sra.} <{Name}>",
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Sr.|Sra.} <{Name} {Name}>",
        "{my name is|Name:|Dear|signed} <{Name} {Name}>",
    ),
    "national_id": ("{SSN |SSN: |}<{9:3}-{9:2}-{9:4}>",),
    "secret": (
        "<{password|passwd|pwd|secret|token|api_key}={x:8-32}>",
        "<{password|passwd|pwd|secret|token|api_key}={w:8-32}{!:0-3}>",
        '{password|secret|token|api_key|key}{ =|:} <"{x:16-64}">',
        '{password|secret|token|api_key|key}{ =|:} <"{x:16-64}"{!:1-4}>',
        "{password|secret|token|api_key|key}{ =|:} <{w:10-40}>",
        "<AKIA{W:16}{!:0-3}>",
        "<AKIA{A:16}>",
        "<{sk-|ghp_}{w:24-48}>",
    ),
    "spelled_email": (
        "<{a:3-9} [at] {a:4-9} [dot] {com|org|net}>",
        "<{a:3-9}{(at)|[at]}{a:4-9}.{com|org|net}>",
    ),
}

# Hard negatives: text the tagger must not tag, because it is not PII or the regexes handle it.
_NON_PII_TEMPLATES = (
    "{version|Version|page|chapter|in|about|No.|figure} {9:1-4}",
    "{v|Version |}{9:1-2}.{9:1-2}{|.0|.12}",
    "{9:1-4} {a:3-8}",
    "{9:1-4} {Name}",
    "{9:5-14}",
    "{9:20-24}",
    "{$|€|}{9:1-3}{,|.}{9:2-3}{|%}",
    "{on |since |}{9:4}-{9:2}-{9:2}",
    "{on |since |}{9:2}/{9:2}/{9:4}",
    "{9:2}:{9:2}",
    "{9:1-4}-{9:1-4}",
    "{9:4} {9:4} {9:4} {9:4}",
    "ISBN 978-{9:1}-{9:3}-{9:5}-{9:1}",
    "{9:1-3}.{9:1-3}.{9:1-3}.{9:1-3}",
    "{a:3-9}{.|_|}{9:0-2}@{a:4-9}{9:0-1}.{example.|}{com|org|net}",
    "{https://|http://|www.}{a:4-9}.{com|org|net}/{a:0-12}",
    "{the |}{Name} {Name}",
    "{A:2-4} {Name} {Name} {Name}",
    "{A:2-4}{ |-|}{A:2-4} {9:1}.{9:1}",
    "{A:1-3}{9:1-3}",
    "{A:10-30}{|!|!!}",
    "{a:12-40}",
    "+{9:1-2}",
    "{!:0-2}{Name}{a:0-9}{!:0-5}",
    "{!:0-2}{a:0-16}{!:1-5}",
    '"{a:3-20}"',
    "{a:1-8}{=| = }{9:1-3}",
    "{a|the|your} {password|secret|token|key|name|call|street|road|drive} {a:2-8}",
)

_ALPHABETS = {
    "9": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "w": string.digits + string.ascii_letters,
    "W": string.digits + string.ascii_uppercase,
    "!": "!#$%&*.,:;?()[]|",
}

_EXCERPT_CHARACTERS = 160


def generate_synthetic_examples(
    docs: DataFrame, n_examples: int = 4000, *, text: str = "text", seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text`` and ``spans`` from at most that many documents.

    Words containing a digit, @ or = are removed from the document excerpts, since they may be
    unlabelled PII. If the corpus has no text, the examples contain only the synthetic content.
    """
    start = (
        F.pmod(F.xxhash64(column(text)), F.length(column(text)) + 1)
        - _EXCERPT_CHARACTERS // 2
    )
    excerpt = sanitized_text(text).substr(
        F.greatest(start, F.lit(1)), F.lit(_EXCERPT_CHARACTERS)
    )
    sample = bounded_sample(
        docs.select(excerpt.alias("excerpt")), n_examples, F.col("excerpt")
    )
    excerpts = sorted(set(sample.toArrow()["excerpt"].to_pylist())) or [""]

    rng = random.Random(seed)
    rows = [_generate_example(rng.choice(excerpts), rng) for _ in range(n_examples)]
    schema = T.StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}")
    table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
    return docs.sparkSession.createDataFrame(table, schema)


def _generate_example(excerpt: str, rng: random.Random) -> dict:
    words = [word for word in excerpt.split() if not re.search(r"[\d@=]", word)]
    insert_index = rng.randint(0, len(words))
    kind = rng.choice(list(_PII_TEMPLATES)) if rng.random() < 0.55 else None
    template = rng.choice(_PII_TEMPLATES.get(kind, _NON_PII_TEMPLATES))
    rendered = re.sub(
        r"\{(.*?)\}", lambda match: _fill_placeholder(match[1], rng), template
    )
    prefix, _, pii_value = rendered.removesuffix(">").partition("<")

    before = " ".join([*words[:insert_index], prefix])
    after = " ".join([rng.choice(["", "", "", ".", ","]), *words[insert_index:]])
    spans = [Span(kind, len(before), len(before) + len(pii_value))] if kind else []
    return {"text": before + pii_value + after, "spans": spans}


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "Name":
        return _fill_placeholder("a:3-9", rng).capitalize()
    if match := re.fullmatch(r"(.):(\d+)(?:-(\d+))?", placeholder):
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))
    return rng.choice(placeholder.split("|"))
