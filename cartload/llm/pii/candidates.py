"""High-recall regex patterns that generate candidate PII spans, and the features used to classify them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.llm.corpus import DOC_KEY, doc_key, sanitize_text

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban")


@dataclass(frozen=True)
class CandidateGenerator:
    """A pattern whose leftmost matches are candidates. Base matches that satisfy `passes_check` are always redacted."""

    kind: str
    pattern: str
    is_base: bool = False


# Possessive quantifiers and first-character guards keep matching linear and avoid stack overflows on any input. They
# do not change what the base patterns match.
_EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART_PATTERN + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        is_base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", is_base=True
    ),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", is_base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", is_base=True),
    CandidateGenerator(
        "email",
        _EMAIL_LOCAL_PART_PATTERN
        + r" ?[\[(]at[\])] ?[A-Za-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[0-9+(])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-]?)"
        r"[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator("ssn", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2}(?: ?[A-Z0-9]{3}[0-9]){1,5}(?: ?[0-9]{1,3})?",
    ),
)
# Skip texts that contain none of these characters. The colon covers IPv6 addresses that use only the letters a to f.
_PREFILTER_PATTERN = r"[0-9@:\[(]"

# Context keywords that indicate each kind of PII, and keywords that indicate a non-PII number.
PII_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "write to"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "ref",
    "version",
    "build",
    "timestamp",
)

_CONTEXT_CHARS_BEFORE = 32
_CONTEXT_CHARS_AFTER = 8


def generate_candidates(docs: DataFrame) -> DataFrame:
    """Return every generator's matches in each distinct document, partitioned by `DOC_KEY`. Matches may overlap.

    Each candidate has `kind`, `start` and `end` (in code points), `byte_start`, `byte_end`, `is_base` and `features`.
    """
    texts = docs.filter(F.col("text").cast("string").rlike(_PREFILTER_PATTERN)).select(
        doc_key(), sanitize_text()
    )
    match_columns = {
        f"values_{i}": F.regexp_extract_all("text", F.lit(g.pattern), 0)
        for i, g in enumerate(CANDIDATE_GENERATORS)
    }
    match_array = F.concat(
        *(_extract_matches(i, F.col(name)) for i, name in enumerate(match_columns))
    )
    # Use inline_outer so Spark does not run the regexes a second time just to filter out texts without matches.
    matches = (
        texts.withColumns(match_columns)
        .select(DOC_KEY, F.inline_outer(match_array))
        .filter("value IS NOT NULL")
    )
    with_context = matches.select(
        DOC_KEY,
        "generator",
        "number",
        "value",
        F.right("gap", F.lit(_CONTEXT_CHARS_BEFORE)).alias("before"),
        F.left("next_gap", F.lit(_CONTEXT_CHARS_AFTER)).alias("after"),
        (F.length("gap") + F.length("value")).alias("n_chars"),
        (F.octet_length("gap") + F.length("value")).alias("n_bytes"),
    )
    cumulative_window = Window.partitionBy(DOC_KEY, "generator").orderBy("number")
    with_offsets = (
        with_context.repartition(DOC_KEY)
        .distinct()
        .withColumns(
            {
                "end": F.sum("n_chars").over(cumulative_window),
                "byte_end": F.sum("n_bytes").over(cumulative_window),
            }
        )
        .withColumn(
            "kind",
            F.lit([generator.kind for generator in CANDIDATE_GENERATORS])[
                F.col("generator")
            ],
        )
        .withColumn("digits", F.regexp_replace("value", "[^0-9]", ""))
        .withColumn("passes_check", _passes_check())
    )
    is_base_generator = F.lit(
        [generator.is_base for generator in CANDIDATE_GENERATORS]
    )[F.col("generator")]
    return with_offsets.select(
        DOC_KEY,
        "kind",
        (F.col("end") - F.length("value")).alias("start"),
        "end",
        (F.col("byte_end") - F.length("value")).alias("byte_start"),
        "byte_end",
        (is_base_generator & F.col("passes_check")).alias("is_base"),
        F.array(
            *(
                feature.cast("int")
                for feature in (*_format_features(), *_context_features())
            )
        ).alias("features"),
    )


def _extract_matches(generator_index: int, values: Column) -> Column:
    """Zip each match with the unmatched text on either side. A running sum of gap and match lengths gives offsets."""
    gaps = F.split("text", CANDIDATE_GENERATORS[generator_index].pattern)
    zipped = F.arrays_zip(
        values.alias("value"),
        gaps.alias("gap"),
        F.slice(gaps, 2, F.size(values)).alias("next_gap"),
    )
    indexed = F.transform(
        zipped,
        lambda row, i: row.withField("generator", F.lit(generator_index)).withField(
            "number", i
        ),
    )
    return F.when(F.size(values) > 0, indexed).otherwise(F.array())


def _passes_check() -> Column:
    """Check that a value is in range for its kind and, for card numbers, has a valid Luhn checksum."""
    luhn_sum = """aggregate(
        transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
        0, (total, term) -> total + IF(term > 9, term - 9, term))"""
    return F.expr(f"""CASE kind
        WHEN 'ip' THEN forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))
        WHEN 'card' THEN IF(length(digits) BETWEEN 13 AND 19, {luhn_sum} % 10 = 0, false)
        WHEN 'phone' THEN length(digits) BETWEEN 9 AND 15
        ELSE true END""")


def _format_features() -> list[Column]:
    count_patterns = [
        "[0-9]",
        "[0-9]+",
        "(?<![0-9])[0-9]{4}(?![0-9])",
        "[A-Za-z]",
        r"\.",
        "-",
        " ",
        ":",
        r"\(",
        r"\+",
    ]
    return [
        *(F.col("kind") == kind for kind in PII_KINDS),
        *(F.regexp_count("value", F.lit(pattern)) for pattern in count_patterns),
        F.col("passes_check"),
    ]


def _context_features() -> list[Column]:
    def has_preceding_keyword(keywords: tuple[str, ...]) -> Column:
        return F.col("before").rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
        )

    return [
        F.coalesce(
            *(
                F.when(F.col("kind") == kind, has_preceding_keyword(keywords))
                for kind, keywords in PII_KEYWORDS.items()
            )
        ),
        has_preceding_keyword(NON_PII_KEYWORDS),
        F.col("before").rlike(r"(?:\w|(?:^|\w)[./-])\z")
        | F.col("after").rlike(r"^(?:\w|[./-][0-9])"),
        F.col("before").rlike(r"(?:^|\s)[$€£] ?\z")
        | F.col("after").rlike(r"^ ?(?:€|(?:USD|EUR|bytes|ms)\b)"),
    ]
