"""Candidate patterns and labeling rules for each kind of personal data.

Patterns use possessive quantifiers and match only at the start of a run of their characters. This
does not change the matches, but keeps time linear and stack depth constant on pathological input
such as a million digits.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.llm.support.columns import build_alternation_pattern, let, total

# Prior accuracy of each labeler, in vote order.
LABELER_RELIABILITIES = {
    "format": 0.8,
    "checksum": 0.9,
    "gazetteer": 0.8,
    "stop_list": 0.95,
    "cue": 0.8,
    "counter_cue": 0.95,
}

# Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alejandro",
    "Alice",
    "Ana",
    "Andreas",
    "Andrew",
    "Anna",
    "Anne",
    "Antonio",
    "Barbara",
    "Camille",
    "Carlos",
    "Carmen",
    "Catherine",
    "Charles",
    "Claudia",
    "Daniel",
    "David",
    "Elizabeth",
    "Emily",
    "Emma",
    "Francisco",
    "François",
    "George",
    "Hans",
    "Isabel",
    "Isabelle",
    "James",
    "Jane",
    "Javier",
    "Jean",
    "Jennifer",
    "Jessica",
    "John",
    "José",
    "Joseph",
    "Juan",
    "Julia",
    "Jürgen",
    "Karen",
    "Klaus",
    "Laura",
    "Linda",
    "Lisa",
    "Lucía",
    "Luis",
    "Manuel",
    "Maria",
    "María",
    "Marie",
    "Mary",
    "Matthew",
    "Michael",
    "Michel",
    "Miguel",
    "Monika",
    "Nathalie",
    "Nicolas",
    "Patricia",
    "Paul",
    "Peter",
    "Petra",
    "Philippe",
    "Pierre",
    "Richard",
    "Robert",
    "Sabine",
    "Sarah",
    "Sophie",
    "Stefan",
    "Susan",
    "Thomas",
    "Ursula",
    "William",
    "Wolfgang",
)

# Titles and greetings that precede a person's name.
SALUTATIONS = (
    "Dear",
    "Dr",
    "Frau",
    "Herr",
    "Madame",
    "Miss",
    "Mme",
    "Monsieur",
    "Mr",
    "Mrs",
    "Ms",
    "Prof",
    "Señor",
    "Señora",
    "Sr",
    "Sra",
)

# Street suffixes, and words that indicate an organization or place rather than a person.
STREET_TYPES = (
    "Ave",
    "Avenue",
    "Blvd",
    "Boulevard",
    "Court",
    "Drive",
    "Lane",
    "Place",
    "Rd",
    "Road",
    "Street",
)
INSTITUTIONS = (
    "Airport",
    "Bank",
    "College",
    "Company",
    "Foundation",
    "Hospital",
    "Inc",
    "Institute",
    "Ltd",
    "Museum",
    "School",
    "University",
    *STREET_TYPES,
)

# Documented prefixes of common access key formats.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Placeholders used for secrets in documentation.
PLACEHOLDERS = ("***", "changeme", "placeholder", "redacted", "xxxx", "your-", "your_")

# Context keywords that indicate a kind of personal data or, for negative cues, a non-personal number.
CARD_CUES = ("amex", "card", "carte", "karte", "mastercard", "tarjeta", "visa")
EMAIL_CUES = ("contact", "correo", "courriel", "email", "mail", "mailto")
PHONE_CUES = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "teléfono",
    "téléphone",
)
SECRET_CUES = (
    "bearer",
    "key",
    "passphrase",
    "passwd",
    "password",
    "passwort",
    "pwd",
    "secret",
    "token",
)
NEGATIVE_CUES = (
    "build",
    "checksum",
    "commit",
    "doi",
    "hash",
    "invoice",
    "isbn",
    "md5",
    "order",
    "part",
    "release",
    "serial",
    "sha",
    "sha1",
    "sha256",
    "sku",
    "version",
)


@dataclass(frozen=True)
class PersonalDataKind:
    """The candidate pattern and labeling rules for one kind of personal data.

    ``trigger`` is a prefilter: a character class that occurs in every match. A ``base`` candidate is
    personal data if and only if it passes its ``check``. ``likely`` and ``unlikely`` are format
    patterns, ``known`` and ``stop_list`` are gazetteers, and ``cues`` are keywords that shortly
    precede a match. A labeler abstains if the kind defines no rule for it.
    """

    name: str
    pattern: str
    trigger: str | None = "[0-9]"
    base: bool = False
    check: Callable[[Column], Column] | None = None
    likely: str | None = None
    unlikely: str | None = None
    known: str | None = None
    stop_list: str | None = None
    cues: Sequence[str] = ()

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return a match's votes in :data:`LABELER_RELIABILITIES` order, given its lowercase left context."""

        def vote(
            text: Column,
            positive_pattern: str | None,
            negative_pattern: str | None = None,
        ) -> Column:
            positive, negative = (
                text.rlike(p) if p else F.lit(False)
                for p in (positive_pattern, negative_pattern)
            )
            return F.when(positive, 1).when(negative, -1).otherwise(0)

        return F.array(
            vote(value, self.likely, self.unlikely),
            F.when(self.check(value), 1).otherwise(-1) if self.check else F.lit(0),
            vote(value, self.known),
            vote(value, None, self.stop_list),
            vote(left_context, _build_cue_pattern(self.cues)),
            vote(left_context, None, _build_cue_pattern(NEGATIVE_CUES)),
        )


def _build_cue_pattern(cues: Sequence[str]) -> str:
    filler = r"(?:\W++(?:address|at|is|me|no|number|on|us|was)\b)*+"
    return rf"(?U)(?<!\p{{L}}){build_alternation_pattern(cue.lower() for cue in cues)}{filler}\W*+\z"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_ipv4_octets(value: Column) -> Column:
    return value.rlike(r"\A(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|\z)){4}\z")


def _passes_luhn(value: Column) -> Column:
    def is_valid(digits: Column) -> Column:
        reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
        weighted = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        checksum = total(weighted, lambda n: F.when(n > 9, n - 9).otherwise(n))
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++"

PERSONAL_DATA_KINDS = (
    PersonalDataKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        trigger="@",
        base=True,
        likely=r"\.[A-Za-z]{2,24}\z",
        unlikely=r"[0-9-]\z",
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|io|net|org|uk)\z",
        stop_list=r"(?i)\A(?:info|no-?reply|postmaster|support)@|\.(?:gif|jpg|png)\z",
        cues=EMAIL_CUES,
    ),
    PersonalDataKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        base=True,
        check=_has_valid_ipv4_octets,
        likely=r"\A[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
        unlikely=r"[0-9]{4}",
        stop_list=r"\A(?:0|127|255)\.",
        cues=("client", "host", "ip", "server"),
    ),
    PersonalDataKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        base=True,
        check=_passes_luhn,
        likely=r"\A[0-9]{4}(?:[\x20-]?[0-9]{4}){3}\z",
        unlikely=r"\A.{0,11}\z",
        known=r"\A(?:3[47]|4|5[1-5]|6011).{12}",
        cues=CARD_CUES,
    ),
    PersonalDataKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        base=True,
        check=_has_phone_length,
        likely=r"\A\+[1-9][0-9]{0,2}(?:[\x20().-]{0,2}[0-9]){7,12}\z",
        known=r"\A\+(?:1|33|34|44|49|52|91)",
        cues=PHONE_CUES,
    ),
    PersonalDataKind(
        "local_phone",
        r"(?<![\w.+-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![\w-])",
        likely=r"\A\(?[2-9][0-9]{2}\W{1,2}[2-9][0-9]{2}[.-]",
        unlikely=r"\A\(?[01]",
        cues=PHONE_CUES,
    ),
    # Catches card numbers adjacent to other digits, which the base pattern would merge into one match.
    PersonalDataKind(
        "payment_card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
        check=_passes_luhn,
        cues=CARD_CUES,
    ),
    PersonalDataKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++\x20?[\[(]at[\])]\x20?"
        r"[\w-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\.)\w++)++",
        trigger=r"[\[(]",
        known=r"\W(?:com|de|edu|es|fr|gov|io|net|org|uk)\z",
        cues=EMAIL_CUES,
    ),
    PersonalDataKind(
        "ipv6",
        r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?![\w:])",
        trigger="[=:]",
        likely=r"\A[23]\p{XDigit}{3}(?:.*::|(?::\p{XDigit}++){7})",
        cues=("client", "host", "ip", "ipv6", "server"),
    ),
    PersonalDataKind(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        check=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z"),
        cues=("social security", "ssn"),
    ),
    PersonalDataKind(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        check=_passes_mod_97,
        cues=("account", "compte", "cuenta", "iban", "konto"),
    ),
    PersonalDataKind(
        "password",
        r"""(?<=[=:]\x20?["']?)[^\s"'/][^\s"']{5,}+""",
        trigger="[=:]",
        likely=r"\A(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[^&./:=]{12,}+\z",
        stop_list=f"(?i){build_alternation_pattern(PLACEHOLDERS)}|\\A[<$]",
        cues=SECRET_CUES,
    ),
    PersonalDataKind(
        "key",
        r"(?<![\w-])[\w-]{20,}+",
        trigger=None,
        # A plain hex string is as likely to be a digest as a key, so defer to the context labelers.
        likely=r"\A(?![0-9a-f-]++\z)(?:[^0-9]*+[0-9]++[A-Za-z]){3}",
        unlikely=r"\A(?:[A-Z]?[a-z_-]++|[0-9-]++)\z",
        known=rf"\A{build_alternation_pattern(KEY_PREFIXES)}",
        stop_list=f"(?i){build_alternation_pattern(PLACEHOLDERS)}",
        cues=SECRET_CUES,
    ),
    PersonalDataKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
        cues=(
            "birth",
            "birthday",
            "born",
            "dob",
            "geboren am",
            "nacida el",
            "nacido el",
            "né le",
        ),
    ),
    PersonalDataKind(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?:\x20{_CAPITALISED_WORD_PATTERN}){{2,4}}",
        known=rf"\x20{build_alternation_pattern(STREET_TYPES)}\b",
        cues=("address", "lives", "resides"),
    ),
    PersonalDataKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{build_alternation_pattern(SALUTATIONS)}\x20)"
        rf"{_CAPITALISED_WORD_PATTERN}(?:\x20\p{{Lu}}\.)?(?:\x20{_CAPITALISED_WORD_PATTERN}){{1,2}}",
        trigger=None,
        known=rf"(?:\A|\x20){build_alternation_pattern(GIVEN_NAMES)}\x20",
        stop_list=rf"\x20{build_alternation_pattern(INSTITUTIONS)}\z|\A(\p{{L}}++)\x20\1\b",
        cues=(*SALUTATIONS, "name", "regards", "sincerely"),
    ),
)
