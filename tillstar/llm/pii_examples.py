"""A small synthetic training set for the PII tagger, for users without labelled data of their own.

All names, numbers and words are generated from the templates below; none comes from a real person.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.pii_patterns import Span
from tillstar.llm.word_shapes import CUE_WORDS
from tillstar.operators.frames import create_literal_df

SPANS_SCHEMA = "array<struct<kind string, start long, end long>>"

# Template syntax: <kind:...> annotates a PII span, # is a digit, ^ an uppercase letter, ~ a punctuation mark,
# {word} or {Word} a random word, and a group name such as {title} or {Title} a cue word from that group.
_PII_TEMPLATES = [
    "{Title}. <name:{Word}>",
    "{Title}. <name:{Word} {Word}>",
    "{Title} <name:{Word}>",
    "{Title} <name:{Word} {Word}>",
    "{Title}. <name:{Word} ^. {Word}>",
    "{Greeting} <name:{Word} {Word}>,",
    "{Greeting}, <name:{Word} {Word}-{Word}>",
    "my {name} is <name:{Word} {Word}>",
    "{Name}: <name:{Word} {Word}>",
    "lives at <address:### {Word} {Street}>",
    "<address:## {Word} {Street}>",
    "<address:# {Word} {Street}>",
    "<address:#### {Word} {Word} {Street}>",
    "<contact:(###) ###-####>",
    "<contact:###-###-####>",
    "<contact:###.###.####>",
    "{phone} me at <contact:###-####>",
    "{Phone}: <contact:#### ######>",
    "{Phone}: <contact:### #### ####>",
    "{phone} <contact:##########>",
    "<contact:{word}.##@{word}#.{word}.{word}>",
    "<contact:{word}@{word}.{word}>",
    "<identity:###-##-####>",
    "{Identity} number <identity:###-##-####>",
    "{Identity}: <identity:#########>",
    "{identity} no. <identity:^########>",
    "{Account}: <account:^^####################>",
    "<account:^^## #### #### #### #### ##>",
    "<account:^^##^^^^##############>",
    "{account} number <account:##########>",
    "{Account} <account:################>",
    "{birth} on <birth_date:## {Month} ####>",
    "{birth} on <birth_date:# {Month} ####>",
    "{birth} <birth_date:{Month} ##, ####>",
    "{Birth}: <birth_date:####-##-##>",
    "{Birth}: <birth_date:##/##/####>",
]
# Hard negatives: phrases that resemble the templates above but contain no PII.
_NON_PII_TEMPLATES = [
    *("#" * digits for digits in (1, 2, 3, 4, 5, 6, 9, 10, 13, 16)),
    "version #.#",
    "{Word} #.#.##",
    "{Word} {Word}",
    "the {Word} {Word} {Word},",
    "^^^ {Word} {Word} {Word}",
    "^^ ^^-^^ #.#",
    "^^^^^ ^^^ ^^^^^^^",
    "{word} | {Word} | {word}",
    "{Word}. {Word}. {Word}",
    "## {Word} {word}",
    "### {Word}. {Word}",
    "on ## {Month} ####",
    "{Month} ##, ####",
    "####-##-##",
    "on ##/##/####",
    "####-####",
    "pages ###-###",
    "##:##",
    "$#,###.##",
    "##%",
    "###.##.###.##",
    "order number ########",
    '{word} = "#{word}##{word}#{word}###{word}#"',
    "[{word}] [#]",
    "{Street}. {Word}",
    "{Word} {street}",
    *(f"{{{group}}}" for group in CUE_WORDS),
    *(f"{{{group.title()}}} {{word}}" for group in CUE_WORDS),
]
_COMMON_WORD_TEMPLATES = "{word} {word} {word} {word} {Word} {Word} {link} ^^^".split()
_RARE_WORD_TEMPLATES = """{Word}. {Link} {Street} {Word}-{Word} ^ ^^^^^^ {word}### ^#### ^^## # ## ### #### ({word})
~ ~~ {word}~ {word}~~~ {Word}~ {link}~~ ^^^^~~ ~{word}~ {word}~{word} {word}~{word}~~{word}~#~{word}~^~{word}""".split()
_ANNOTATION_PATTERN = re.compile(r"<(\w+):([^>]*)>|([^<]+)")


def generate_synthetic_examples(
    spark: SparkSession, num_lines: int = 2000
) -> DataFrame:
    """Generate a deterministic DataFrame of synthetic ``text`` lines and their PII ``spans``."""
    rng = Random(0)
    rows = [
        _render_line(rng, _sample_phrases(rng, line_idx))
        for line_idx in range(num_lines)
    ]
    return create_literal_df(spark, rows, f"text string, spans {SPANS_SCHEMA}")


def _sample_phrases(rng: Random, line_idx: int) -> list[str]:
    """Sample the phrase templates for one line.

    Even lines contain PII. Odd lines are negative examples, so the model learns that a word shape alone is not PII,
    even when repeated.
    """
    if line_idx % 2 == 0:
        pii_template = _PII_TEMPLATES[line_idx // 2 % len(_PII_TEMPLATES)]
        phrases = [
            pii_template,
            rng.choice(_NON_PII_TEMPLATES),
            *rng.choices(_COMMON_WORD_TEMPLATES, k=rng.randint(0, 6)),
        ]
    elif line_idx % 8 == 1:
        phrases = [
            rng.choice(_COMMON_WORD_TEMPLATES + _RARE_WORD_TEMPLATES)
        ] * rng.randint(4, 16)
    else:
        words = rng.choices(
            _COMMON_WORD_TEMPLATES * 3 + _RARE_WORD_TEMPLATES, k=rng.randint(0, 10)
        )
        phrases = [*rng.choices(_NON_PII_TEMPLATES, k=2), *words]
    rng.shuffle(phrases)
    return phrases


def _render_line(rng: Random, phrases: list[str]) -> tuple[str, list[Span]]:
    text, spans = "", []
    for phrase in phrases:
        is_sentence_start = not text or text.endswith((". ", "! "))
        for kind, pii_template, plain_template in _ANNOTATION_PATTERN.findall(phrase):
            rendered = re.sub(
                r"[#^~]|\{(\w+)\}",
                lambda placeholder: _fill_placeholder(rng, placeholder),
                pii_template or plain_template,
            )
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(rendered)))
            text += (
                rendered[0].upper() + rendered[1:]
                if is_sentence_start and not kind
                else rendered
            )
            is_sentence_start = False
        text += rng.choices([" ", ". ", ", ", "! ", ": "], [70, 18, 9, 2, 1])[0]
    return text, spans


def _fill_placeholder(rng: Random, placeholder: re.Match) -> str:
    if not placeholder[1]:
        return rng.choice(
            {"#": string.digits, "^": string.ascii_uppercase, "~": string.punctuation}[
                placeholder[0]
            ]
        )
    group = placeholder[1].lower()
    if group == "word":
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    else:
        word = rng.choice(CUE_WORDS[group].split())
    return word.capitalize() if placeholder[1].istitle() else word
