"""Labeling functions that vote on candidate PII spans using regexes, gazetteers and surrounding context."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given and family names, institution and place words, street types, and email domain words.
_GIVEN_NAMES = """
    Ahmed Ali Ana Anna Carlos Carmen Charles Daniel David Elizabeth Emma Fatima Hans James Jane Jean Jennifer John
    Jose Juan Julia Laura Linda Luis Maria Marie Mark Mary Michael Mohammed Olivia Paul Peter Pierre Priya Richard
    Robert Sarah Sofia Sophie Susan Thomas Wei William
"""
_FAMILY_NAMES = """
    Bernard Brown Chen Davis Doe Dubois Fernandez Fischer Garcia Gonzalez Johnson Jones Khan Kim Kumar Lee Lopez Martin
    Martinez Meyer Miller Moreau Müller Nguyen Patel Rodriguez Schmidt Schneider Silva Singh Smith Taylor Wang Weber
    Williams Wilson Zhang
"""
_NON_PERSON_WORDS = """
    Airport Avenue Bank City College Commons Company Corporation County Department Foundation General Hospital Hotel
    Institute Lake License Museum New Park Public River Road School States Street United University
"""
_STREET_WORDS = "Ave Avenida Avenue Boulevard Calle Court Drive Lane Place Road Rue Square St Strasse Straße Street Way"
_EMAIL_DOMAIN_WORDS = (
    "aol com edu gmail gmx gov hotmail icloud mail net org outlook proton yahoo"
)


@dataclass(frozen=True)
class Labeler:
    """A labeling function that votes for or against a span when `pattern` matches its `field`, and otherwise abstains."""

    name: str
    field: str
    pattern: str
    in_favour: bool = True

    def votes(self, span: Column) -> Column:
        """Return a boolean column that is true if this labeler votes on the span and false if it abstains."""
        return span[self.field].rlike(self.pattern)


def _word_list_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


def _regex_labeler(name: str, pattern: str, in_favour: bool = True) -> Labeler:
    return Labeler(f"regex:{name}", "text", pattern, in_favour)


def _gazetteer_labeler(name: str, words: str, in_favour: bool = True) -> Labeler:
    return Labeler(f"gazetteer:{name}", "text", _word_list_pattern(words), in_favour)


def _context_labeler(
    name: str, keywords: str, in_favour: bool = True, words_between: int = 2
) -> Labeler:
    pattern = (
        rf"(?iu){_word_list_pattern(keywords)}(?:\W++\w++){{0,{words_between}}}\W*+\z"
    )
    return Labeler(f"context:{name}", "before", pattern, in_favour)


LABELERS = {
    "name": (
        _regex_labeler("middle_initial", r" [A-Z]\. "),
        _gazetteer_labeler("given_name", _GIVEN_NAMES),
        _gazetteer_labeler("family_name", _FAMILY_NAMES),
        _gazetteer_labeler("institution", _NON_PERSON_WORDS, in_favour=False),
        _context_labeler(
            "title",
            r"mr mrs ms dr prof herr frau mme sra dear signed regards name name\sis",
            words_between=0,
        ),
        Labeler(
            "context:person_follows",
            "after",
            r"^,? (?:aged|born|said|says|wrote|lives|\(\d\d\))",
        ),
    ),
    "address": (
        _regex_labeler("house_number", r"^[1-9]\d{0,2} "),
        _gazetteer_labeler("street", _STREET_WORDS),
        _context_labeler(
            "residence",
            "address adresse dirección deliver live lives resides ship wohnt",
        ),
        Labeler("context:postcode", "after", r"^\.?,.{0,30}\b\d{5}\b"),
    ),
    "number": (
        _regex_labeler(
            "personal_form",
            r"^(?:\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\d{3}-\d\d-\d{4}|\d{4}(?:[ -]\d{4}){3})$",
        ),
        _regex_labeler(
            "date_or_amount",
            r"^(?:\d{1,4}([./-])\d\d?\1\d{2,4}|\d{1,3}(?:[ .]\d{3})+)$",
            in_favour=False,
        ),
        _context_labeler(
            "telephone",
            "call cell fax mobile phone tel telefon telephone teléfono téléphone",
        ),
        _context_labeler(
            "identity", "account card carte iban karte passport security ssn tarjeta"
        ),
        _context_labeler(
            "catalogue",
            "doi invoice isbn issn order page serial sku tracking version",
            in_favour=False,
        ),
    ),
    "secret": (
        _regex_labeler(
            "random_form", r"^(?:\p{XDigit}{32,}|(?=.*[a-z])(?=.*[A-Z]).{24,})$"
        ),
        Labeler(
            "gazetteer:key_prefix",
            "text",
            r"^(?:AIza|AKIA|ASIA|gh[opsu]_|glpat-|[ps]k[_-]|xox[abps]-)",
        ),
        _context_labeler(
            "credential",
            "apikey bearer credential key passwd password secret token",
            words_between=1,
        ),
        Labeler("context:assignment", "before", r"""[=:]\s*+["']?\z"""),
        _context_labeler(
            "checksum",
            "checksum commit digest hash md5 sha sha1 sha256 uuid",
            in_favour=False,
        ),
    ),
    "spelled_email": (
        _regex_labeler("brackets", r"[\[(](?:at|dot)[\])]"),
        _gazetteer_labeler("mail_domain", _EMAIL_DOMAIN_WORDS),
        _context_labeler("contact", "contact email mail reach write"),
    ),
}


def vote_mask(span: Column) -> Column:
    """Return a bitmask with one bit per labeler of the span's kind, set if it votes. Null for rule-based kinds."""
    return F.coalesce(
        *(
            F.when(
                span["kind"] == kind,
                sum(
                    labeler.votes(span).cast("int") * 2**bit
                    for bit, labeler in enumerate(labelers)
                ),
            )
            for kind, labelers in LABELERS.items()
        )
    )
