"""Generate synthetic training examples from an unlabeled corpus.

Corpus excerpts provide the context. Each is injected with synthetic PII in a variety of common
formats, or with hard negatives: numbers and codes that are not PII.
"""

import random
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    get,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    xxhash64,
)

from reelmarket.llm.documents import select_id_and_text
from reelmarket.llm.pii.patterns import passes_luhn
from reelmarket.llm.pii.segments import STREET_TYPES, TITLES, TRIGGER
from reelmarket.llm.tasks import Columns, bounded_sample, map_texts

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"

# Templates by PII kind. Each # is a digit, and `_fill_placeholder` fills the fields in braces.
# Angle brackets delimit the entity when a template also includes context.
PII_TEMPLATES = {
    "email": (
        "{mailbox}@{host}.{tld}",
        "{mailbox}@{host}.{word}.{tld}",
        "{mailbox} at {host} dot {tld}",
        "{word} dot {word} at {host} dot {tld}",
        "{mailbox} [at] {host} [dot] {tld}",
        "{mailbox}(at){host}(dot){tld}",
        "{mailbox} [at] {host}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        "<{byte}.{byte}.{byte}.{byte}>:####",
        "{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}:{hex}",
        "2001:{hex}::{hex}:{hex}",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+{dial} (###) ###-####",
        "+{dial} ## #### ####",
        "+{dial}-###-###-####",
        "+{dial}##########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "Tel: <0### #######>",
    ),
    "ssn": ("###-##-####", "SSN <### ## ####>", "SSN: <#########>"),
    "name": (
        "{title} <{Word}>",
        "{title}. <{Word}>",
        "{title} <{Word} {Word}>",
        "{title}. <{Word} {Word}>",
        "my name is <{Word} {Word}>",
    ),
    "address": ("{house} {Word} {street}", "{house} {Word} {Word} {street}"),
}

# Numbers, codes and words that are not PII. Card-length numbers always fail the Luhn check.
NEGATIVE_TEMPLATES = (
    *("#", "##", "###", "####", "######", "#########", "##########"),
    *(
        "#.#",
        "#.#.#",
        "version #",
        "v#.##.#",
        "#.#.###.####",
        "9##.{byte}.{byte}.{byte}",
    ),
    *("20##-0#-1#", "##/##/####", "##.##.####", "19##-20##", "##:##", "##:##:##"),
    *("$#,###.##", "###,###,###", "##%", "##.#####", "(19##)", "[##]", "pp. ###-###"),
    *("## ## ###", "# {Word} {Word}", "{word}-#", "@{word}", "{word} dot {word}"),
    *("{word} at {word}", "{Word} {Word}", "{Word} {Word} {Word}"),
    *("ISBN 978-#-###-#####-#", "################", "#### #### #### ####"),
    *("{hex}{hex}{hex}{hex}", '{word} = "{hex}{hex}{hex}"'),
)

_EXCERPT_CHARACTERS = 160
_CONTEXT_WORDS = 3
_PLACEHOLDER = re.compile(r"#|\{(\w+)\}")
_TRIGGER = re.compile(TRIGGER)


def weak_examples(docs: DataFrame, count: int = 3000) -> DataFrame:
    """Generate ``count`` labeled examples (``text``, ``spans``) from excerpts of ``docs``.

    Takes one excerpt each from up to ``count`` documents, reusing excerpts if there are too few.
    """
    num_offsets = greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))
    start = pmod(xxhash64("doc_id"), num_offsets)
    excerpt = substring("text", start.cast("int") + 1, _EXCERPT_CHARACTERS)
    sample = bounded_sample(
        select_id_and_text(docs).withColumn("text", excerpt), count, "doc_id"
    )
    excerpts = sample.agg(sort_array(collect_list("text")).alias("all"))
    seeds = excerpts.select(
        "all", explode(sequence(lit(0), lit(count - 1))).alias("seed")
    )
    selected_excerpt = get("all", col("seed") % greatest(size("all"), lit(1)))
    return map_texts(
        seeds.select("seed", selected_excerpt.alias("text")),
        _generate_examples,
        f"text string, spans {SPANS_TYPE}",
    )


def inject_synthetic_values(excerpt: str, rng: random.Random) -> tuple[str, list[dict]]:
    """Insert one or two synthetic values into part of ``excerpt``; return the text and spans."""
    words = [word for word in excerpt.split(" ")[1:-1] if not _TRIGGER.search(word)]
    vocabulary = re.findall(r"[^\W\d_]{2,12}", " ".join(words).lower()) or ["example"]
    insert_at = rng.randint(0, len(words))
    text = "".join(
        f"{word} " for word in words[max(insert_at - _CONTEXT_WORDS, 0) : insert_at]
    )
    spans = []
    for _ in range(rng.choice([1, 1, 1, 2])):
        kind = rng.choice([*PII_TEMPLATES, "email", "phone", None, None, None, None])
        template = rng.choice(PII_TEMPLATES.get(kind, NEGATIVE_TEMPLATES))
        parts = re.split("[<>]", template) if "<" in template else ["", template, ""]
        prefix, entity, suffix = (
            _render_template(part, kind, vocabulary, rng) for part in parts
        )
        opening, closing = rng.choice(
            [("(", ")"), ('"', '"'), ("", "."), ("", ","), *[("", "")] * 6]
        )
        text += opening + prefix
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(entity)}
            )
        text += f"{entity}{suffix}{closing} "
    return text + " ".join(words[insert_at : insert_at + _CONTEXT_WORDS]), spans


def _generate_examples(chunk: pa.RecordBatch) -> Iterator[Columns]:
    rows = chunk.to_pylist()
    texts, spans = zip(
        *(
            inject_synthetic_values(row["text"] or "", random.Random(row["seed"]))
            for row in rows
        )
    )
    yield {"text": texts, "spans": spans}


def _render_template(
    template: str, kind: str | None, vocabulary: list[str], rng: random.Random
) -> str:
    while True:
        text = _PLACEHOLDER.sub(
            lambda match: _fill_placeholder(match[1], vocabulary, rng), template
        )
        if template.count("#") < 14 or passes_luhn(re.sub(r"\D", "", text)) == (
            kind == "card"
        ):
            return text


def _fill_placeholder(
    name: str | None, vocabulary: list[str], rng: random.Random
) -> str:
    word = rng.choice(vocabulary)
    other_word = rng.choice(vocabulary)
    match name:
        case "word":
            return word
        case "Word":
            return word.title()
        case "mailbox":
            number = rng.randrange(100)
            variants = [
                f"{word}{sep}{suffix}"
                for sep in ("", ".", "_")
                for suffix in (other_word, number)
            ]
            return rng.choice([word, *variants])
        case "host":
            return rng.choice(
                [word, word, f"{word}{rng.randrange(10)}", f"{word}-{other_word}"]
            )
        case "tld":
            return rng.choice(["com", "org", "net", "de", "fr"])
        case "byte":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        case "hex":
            return f"{rng.randrange(0x10000):04x}"
        case "dial":
            return str(rng.choice([1, 7, 33, 44, 49, 353]))
        case "house":
            return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
        case "title":
            return rng.choice(TITLES)
        case "street":
            return rng.choice(STREET_TYPES)
    return str(rng.randrange(10))
