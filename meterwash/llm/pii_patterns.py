"""PII detection rules: a Java regex for each entity kind, and lists of known given names.

Every quantifier that can fail to match is bounded, so search time is linear in the text length.
"""

from dataclasses import dataclass

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amélie Anna Barbara Camille Carmen Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel "
        "Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria María Marie Mary Monika Nathalie "
        "Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques "
        "James Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas Paul "
        "Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}
# Honorifics in English, German, French and Spanish.
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra"

# Cased letters and digits. Most caseless scripts also lack spaces, so their letters may be adjacent to an entity.
_ALPHANUMERIC = r"\p{LC}\d"
WORD_START = f"(?<![{_ALPHANUMERIC}])"
WORD_END = f"(?![{_ALPHANUMERIC}])"

NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_GIVEN_NAME_PATTERN = "|".join(
    name for names in GIVEN_NAMES.values() for name in names.split()
)
_TITLE = rf"{WORD_START}(?:{_TITLES})\.? "
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_LABEL = r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private|secret)[_-]?key)["']? {0,3}[=:] {0,3}["']?"""
_PASSWORD_LOOKAHEAD = r"(?=[\w+/-]{20}|[\w+/-]{0,19}\d)"
_KEY_LOOKAHEAD = r"(?=[\w-]{16})(?=[\w-]{0,40}[\dA-Z])"
# Prefixes of common access key formats and of JSON Web Tokens.
_KEY_PREFIX = f"(?:AKIA|gh[opsu]_|sk-|xox[bp]-|eyJ){_KEY_LOOKAHEAD}"
# A key prefix is part of the lead even after a label, so labeled and unlabeled mentions resolve to the same entity.
_SECRET_PREFIX = f"(?:{_SECRET_LABEL}{_PASSWORD_LOOKAHEAD}|Bearer {_KEY_LOOKAHEAD})(?:{_KEY_PREFIX})?|{_KEY_PREFIX}"
# These consume every character that could fail the WORD_END check, so an unbounded match is never discarded.
_SECRET_PART = rf"[{_ALPHANUMERIC}_+/-]{{8,}}+"
_BASE64 = f"[{_ALPHANUMERIC}+/]"


@dataclass(frozen=True)
class EntityKind:
    """Patterns for one kind of PII. A mention has a preserved prefix (``lead``) and a ``body`` that is replaced.

    Only ``before`` and ``after`` may inspect the surrounding text, because mentions are classified in isolation.
    """

    name: str
    body: str
    lead: str = ""
    before: str = ""
    after: str = ""

    @property
    def in_text(self) -> str:
        """Regex that finds a mention within a text."""
        return f"{self.before}(?:{self.lead})(?:{self.body}){self.after}"

    @property
    def whole(self) -> str:
        """Anchored regex that matches an extracted mention and captures the lead as group 1."""
        return rf"\A({self.lead})(?:{self.body})\z"


# The first matching kind takes precedence. Card numbers with an invalid check digit are still treated as PII.
ENTITY_KINDS = (
    EntityKind(
        "email",
        rf"[{_ALPHANUMERIC}][{_ALPHANUMERIC}._%+-]{{0,63}}+@(?:[{_ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}\p{{LC}}{{2,24}}",
    ),
    EntityKind("secret", rf"{_SECRET_PART}(?:\.{_SECRET_PART})*+", lead=_SECRET_PREFIX),
    EntityKind(
        "secret",
        rf"{_BASE64}{{16,}}+(?:\r?\n{_BASE64}++)*+",
        lead=r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\r?\n",
    ),
    EntityKind(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        before=r"(?=\d)(?<!\d\.)",
        after=r"(?!\.\d)",
    ),
    EntityKind(
        "ipv6",
        f"{_HEXTET}(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{1,5}}:(?::{_HEXTET}){{1,5}})",
    ),
    EntityKind("iban", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
    EntityKind("card", r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    EntityKind("national_id", r"\d{3}-\d\d-\d{4}"),
    EntityKind(
        "phone", r"(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}", lead=r"\+1[ .-]?|"
    ),
    EntityKind(
        "phone",
        r"(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11}",
        lead=r"\+(?:[17]|\d{3}(?=[ .(-])|\d\d)[ .-]?",
    ),
    EntityKind(
        "given_name",
        _GIVEN_NAME_PATTERN,
        before=r"(?=\p{Lu}\p{Ll}{1,12}+ \p{Lu})",
        after=f"(?= {NAME_PATTERN}{WORD_END})",
    ),
    # Matches after a title, or directly after a previous match that is a given name or itself follows a title.
    EntityKind(
        "surname",
        NAME_PATTERN,
        before=rf"(?=\p{{Lu}})(?:(?<={_TITLE})|(?<=\G )(?<=(?:{_GIVEN_NAME_PATTERN}) |{_TITLE}\p{{L}}{{2,20}} ))",
    ),
)

# No entity starts with a lowercase word followed by another word, so this lookahead rejects most positions early.
_NOT_PROSE = r"(?!\p{Ll}++[,.]? \p{L})"

ANY_ENTITY_PATTERN = f"{WORD_START}{_NOT_PROSE}(?:{'|'.join(kind.in_text for kind in ENTITY_KINDS)}){WORD_END}"
