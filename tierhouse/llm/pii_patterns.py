"""PII recognizer definitions: candidate patterns, validators, gazetteers and context cues."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierhouse.llm.columns import let

# Span kinds, in output order.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "name", "address")

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = "|".join("""
    Alice Ana Andreas Anna Antonio Barbara Bob Camille Carlos Carmen Charles Claire Daniel David
    Elizabeth Emily Emma Francisco Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer
    Jessica John Jose José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucas Manuel Maria
    María Marie Mary Michael Michel Monika Nathalie Nicolas Patricia Paul Peter Philippe Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
    """.split())
HONORIFICS = "Mr|Mrs|Ms|Dr|Prof|Mme|Mlle|Herr|Frau|Sr|Sra"
STREET_TYPES = "Street|St|Avenue|Ave|Road|Rd|Boulevard|Blvd|Lane|Drive|Court|Place|Way"
PHONE_CUES = "phone|tel|call|mobile|fax|téléphone|telefon|teléfono"
# Context words indicating that the following number or name is usually not PII.
NON_PII_CUES = (
    "version|release|build|isbn|order|invoice|sku|serial|model|commit|checksum|page"
)

Test = Callable[[Column], Column]


@dataclass(frozen=True)
class PatternRecognizer:
    """A candidate pattern for one PII kind, with the rules for the three labelers.

    The pattern runs only on texts whose `clue` prefilter flag is set. The regex labeler votes by
    `well_formed` and abstains where it is null. The gazetteer votes for spans matching `listed` and
    against those matching `placeholder`. The context labeler looks for `cues` just before the span.
    For a `base` recognizer, a match is PII if and only if it is well-formed, regardless of votes.
    """

    kind: str
    pattern: str
    clue: str
    well_formed: Test
    listed: str
    placeholder: str
    cues: str
    base: bool = False


def prefilter_flags(text: Column) -> Column:
    """Compute cheap flags that let most texts skip most of the patterns."""
    return F.struct(
        text.contains("@").alias("at_sign"),
        text.rlike("[0-9]").alias("digit"),
        text.contains(" ").alias("space"),
    )


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _has_valid_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(span: Column) -> Column:
    def passes_luhn(rev_digits: Column) -> Column:
        def add_digit(checksum: Column, position: Column) -> Column:
            value = rev_digits.substr(position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return checksum + F.when(value > 9, value - 9).otherwise(value)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(rev_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(rev_digits).between(13, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(F.reverse(_digits(span)), passes_luhn)


def _regex_labeler(good: str, bad: str = "") -> Test:
    """Build a labeler that is true if `good` matches, else false if `bad` matches, else null."""
    return lambda span: F.when(span.rlike(good), True).when(span.rlike(bad), False)


_NEVER_MATCH_PATTERN = "(?!)"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="at_sign",
        well_formed=lambda span: F.lit(True),
        listed=r"(?i)\.(com|org|net|edu|gov|io|de|es|fr|uk)$",
        placeholder=r"(?i)^(no-?reply|info|support|admin|user)@",
        cues="e-?mail|mailto|contact|write|from|courriel|correo",
        base=True,
    ),
    PatternRecognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        clue="digit",
        well_formed=_has_valid_octets,
        listed=_NEVER_MATCH_PATTERN,
        placeholder=r"^(0|10|127|192\.168|255)\.",
        cues="ip|address|host|client|server|from",
        base=True,
    ),
    PatternRecognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        clue="digit",
        well_formed=_is_card_number,
        listed="^(4|5[1-5]|2[2-7]|3[47]|6011|65)",
        placeholder=r"^([0-9])(?:[ -]?\1)++$",
        cues="card|visa|mastercard|amex|carte|karte|tarjeta",
        base=True,
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        clue="digit",
        well_formed=lambda span: F.length(_digits(span)).between(9, 15),
        listed=r"^\+(1|33|34|44|49)",
        placeholder=r"^\+0",
        cues=PHONE_CUES,
        base=True,
    ),
    PatternRecognizer(
        "phone",
        r"(?=[(0-9])(?<![\w+])(?<![0-9][ .()-]{1,2})"
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        clue="digit",
        well_formed=_regex_labeler(r"^\([2-9]|^[2-9]..([.-])...\1", bad=r"^\(?[01]"),
        listed=r"^\(?(202|206|212|213|305|310|312|404|415|512|617|646|702|713|718|917)",
        placeholder=r"^\(?(800|888|877|866|123)",
        cues=PHONE_CUES,
    ),
    PatternRecognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        clue="digit",
        well_formed=_regex_labeler("^(?!000|666|9)...-(?!00)..-(?!0000)"),
        listed=_NEVER_MATCH_PATTERN,
        placeholder="^(000-00-0000|111-11-1111|999-99-9999)$",
        cues="ssn|social security|taxpayer",
    ),
    PatternRecognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+(?![\w.%+-]{0,64}@)",
        clue="digit",
        well_formed=_regex_labeler(
            r"^(AKIA[0-9A-Z]{16}|gh[pousr]_\w{36})$", bad=r"^\w{8}(-\w{4}){3}-"
        ),
        listed="^(AKIA|AIza|gh[pousr]_|[sp]k[_-]|xox[abp]-)",
        placeholder="(?i)xxxx|your|changeme",
        cues="token|secret|key|password|passwd|bearer",
    ),
    PatternRecognizer(
        "name",
        rf"(?={_CAPITALIZED_WORD_PATTERN}\.? \p{{Lu}})(?<!\p{{L}})(?:(?:{HONORIFICS})\.? {_CAPITALIZED_WORD_PATTERN}(?: {_CAPITALIZED_WORD_PATTERN})?"
        rf"|(?:{GIVEN_NAMES})(?: (?:{GIVEN_NAMES}))? {_CAPITALIZED_WORD_PATTERN}"
        rf"|{_CAPITALIZED_WORD_PATTERN} (?!(?:{HONORIFICS}|{GIVEN_NAMES})\.? \p{{Lu}}){_CAPITALIZED_WORD_PATTERN})",
        clue="space",
        well_formed=_regex_labeler(rf"^({HONORIFICS})\.? ", bad=r"^(\S+) \1$"),
        listed=f"(^| )({GIVEN_NAMES}) ",
        placeholder=f"^(The|Le|La|Les|Der|Die|Das|El|Los|New|San|Saint) | ({STREET_TYPES})$",
        cues="name|dear|signed|regards|sincerely|author|patient|nom|nombre",
    ),
    PatternRecognizer(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?: {_CAPITALIZED_WORD_PATTERN}){{2,4}}",
        clue="digit",
        well_formed=_regex_labeler(_NEVER_MATCH_PATTERN, bad="^0"),
        listed=rf" \S+ ({STREET_TYPES})\b",
        placeholder=_NEVER_MATCH_PATTERN,
        cues="address|lives|resides|ship|deliver|adresse|dirección",
    ),
)
