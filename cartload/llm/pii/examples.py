"""Synthetic sentences with labelled PII spans, for training without an annotated corpus. All values are random."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.pii.candidates import PII_KEYWORDS, NON_PII_KEYWORDS

# Template placeholders: # is a random digit, ~ a hexadecimal digit and ^ an uppercase letter.
# Templates labelled as PII unless preceded by a non-PII keyword.
_DISTINCTIVE_PII_TEMPLATES = {
    "email": ("name## [at] host [dot] example", "first.last(at)host.example"),
    "ip": ("2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~", "2001:db8::~~~~:~~~"),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "ssn": ("###-##-####",),
    "iban": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
}
# Templates labelled as PII only when preceded by a PII keyword.
_AMBIGUOUS_PII_TEMPLATES = {
    "card": ("#############", "###############", "###################"),
    "phone": ("##########", "0## #### ####", "### ### ####"),
    "ssn": ("#########", "### ## ####"),
}
# Templates never labelled as PII: dates, times, amounts, lists, hashes, paths, ISBNs and version numbers.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "20##-0#-1# 1#:2#:3#",
    "1#:2#:3#",
    "19##-20##",
    "19## 19## 20##",
    "##",
    "####",
    "########",
    "## ## ## ## ## ## ## ##",
    "+# ## ## ## ## ## ## ## ## ##",
    "+##.###### (###.###) -##.######",
    "$##########",
    "################ bytes",
    "#.################",
    "~~~a################f~~~",
    "~~~~~c##########",
    "################e~~~~",
    "~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~",
    "########-####-####-~~~~-############",
    "/item/################",
    "978-#-###-#####-#",
    "1#.0.1####.###",
)
_PREFIXES = (
    "",
    "It was ",
    "and then, ",
    "Siehe auch: ",
    "voir (",
    'said "',
    "Thanks.\n",
    "one | ",
    "now!! ",
)
_SUFFIXES = (
    "",
    ".",
    ". Next",
    ", and more",
    " is all",
    ") y más",
    '" again',
    "\nRegards",
    "!! wow",
    " | two",
)
_SEPARATORS = (" ", ": ", " no. ", " is ", " number ")

N_EXAMPLES = 6_000


def generate_labelled_examples(
    spark: SparkSession, n_examples: int = N_EXAMPLES
) -> DataFrame:
    """Generate deterministic rows of `doc_id`, `text` and PII `spans`, each span with `kind`, `start` and `end`."""
    cases = [("", template, "") for template in _NON_PII_TEMPLATES]
    for templates, is_distinctive in (
        (_DISTINCTIVE_PII_TEMPLATES, True),
        (_AMBIGUOUS_PII_TEMPLATES, False),
    ):
        for kind, template in (
            (kind, template) for kind in templates for template in templates[kind]
        ):
            cases += [
                (kind, template, kind),
                (kind if is_distinctive else "", template, ""),
                ("", template, "other"),
            ]
    kind, template, keyword_kind = (
        _array_literal(column)[F.col("id") % len(cases)] for column in zip(*cases)
    )

    keywords = (
        F.when(keyword_kind == name, _choose_by_hash(words))
        for name, words in (PII_KEYWORDS | {"other": NON_PII_KEYWORDS}).items()
    )
    left_context = F.concat_ws(
        "",
        _choose_by_hash(_PREFIXES),
        F.concat(F.coalesce(*keywords), _choose_by_hash(_SEPARATORS)),
    )
    parts = spark.range(n_examples).select(
        "id", kind.alias("kind"), left_context.alias("lead"), template.alias("shape")
    )
    value = F.expr("""array_join(transform(split(shape, ''), (sign, place) -> CASE sign
        WHEN '#' THEN string(pmod(xxhash64(id, place), 10))
        WHEN '~' THEN lower(hex(pmod(xxhash64(id, place), 16)))
        WHEN '^' THEN char(ascii('A') + pmod(xxhash64(id, place), 26))
        ELSE sign END), '')""")
    span_expr = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead) + length(shape))"
    return parts.select(
        F.col("id").alias("doc_id"),
        F.concat("lead", value, _choose_by_hash(_SUFFIXES)).alias("text"),
        F.expr(f"IF(kind = '', array(), array({span_expr}))").alias("spans"),
    )


def _array_literal(values: Sequence[str]) -> Column:
    return F.split(F.lit("\t".join(values)), "\t")


def _choose_by_hash(values: Sequence[str]) -> Column:
    return _array_literal(values)[
        F.pmod(F.xxhash64("id", F.lit(values[-1])), len(values))
    ]
