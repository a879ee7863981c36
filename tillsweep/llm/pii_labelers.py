"""Patterns, validators and labeling functions for rule-based and weakly supervised PII kinds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

# A predicate on a match struct, which has the matched `value` and, for weakly supervised kinds,
# the preceding words in `lead`.
Test = Callable[[Column], Column]
CONTEXT_WORDS = 3

# Common given and family names in English, German, French and Spanish.
PERSON_NAMES = """
    alice andreas anna antonio barbara carlos carmen charles daniel david elizabeth emily emma
    francisco hans isabelle james javier jean jennifer john jose juan julia klaus laura linda lucia
    manuel maria marie mary michael michel nathalie patricia paul peter philippe pierre richard
    robert sabine sarah sophie stefan susan thomas ursula william wolfgang

    becker bernard brown davis dubois dupont durand fernandez fischer garcia gonzalez johnson jones
    lopez martin martinez meyer miller moreau müller rodriguez sanchez schmidt schneider smith
    taylor wagner weber williams wilson
"""
# Words indicating that a capitalised phrase is a non-person entity or the start of a sentence.
COMMON_WORDS = """
    airport association avenue bank city college company corporation county department foundation
    general hospital institute international lake licence license limited museum national new
    north public river road school south states street the this united university
"""
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton yahoo"
STREET_TYPES = "ave avenue blvd boulevard drive lane rd road street"
# Cue words and introduction phrases that precede a person's name.
NAME_CUES = """
    appelle dear dr frau heiße herr llamo madame monsieur mr mrs ms name prof señor señora signed
"""
INTRODUCTION_PATTERN = (
    "(?:my|his|her|their) name is|mein name ist|ich heiße|je m appelle|me llamo"
)
# Cue words indicating that the following number is a reference number rather than PII.
REFERENCE_CUES = (
    "article build invoice isbn item model order part product serial tracking version"
)


def tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def preceding_words(prefix: Column) -> Column:
    """Return the last `CONTEXT_WORDS` words of `prefix`, lowercased and in reverse order.

    There is no limit on word length or on the distance between words.
    """
    reversed_pattern = rf"\A(?:\P{{L}}*+\p{{L}}++){{0,{CONTEXT_WORDS}}}"
    return reverse(
        tokenize(reverse(regexp_extract(reverse(prefix), reversed_pattern, 0)))
    )


def never(match: Column) -> Column:
    return lit(False)


def always(match: Column) -> Column:
    return lit(True)


def matches_pattern(pattern: str) -> Test:
    return lambda match: match["value"].rlike(rf"\A(?:{pattern})\z")


def contains_any_word(words: str) -> Test:
    return lambda match: lower(match["value"]).rlike(_any_word_pattern(words))


def preceded_by_cue(words: str, window_size: int = CONTEXT_WORDS) -> Test:
    """Build a predicate that checks for any of `words` in the `window_size` preceding words."""
    pattern = _any_word_pattern(words)
    return lambda match: array_join(F.slice(match["lead"], 1, window_size), " ").rlike(
        pattern
    )


def matches_with_context(pattern: str) -> Test:
    """Build a predicate that checks whether "<preceding words> : <value>" ends with `pattern`."""

    def predicate(match: Column) -> Column:
        phrase = concat_ws(" ", reverse(match["lead"]), lit(":"), match["value"])
        return phrase.rlike(rf"(?<!\S)(?:{pattern})\z")

    return predicate


def has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda match: length(_extract_digits(match)).between(min_digits, max_digits)


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, position: Column) -> Column:
        scaled = digit.cast("int") * (1 + position % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(_extract_digits(match)), ""), luhn_term)
    return has_digit_count(13, 19)(match) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match["value"], "[^0-9]", "")


def _any_word_pattern(words: str) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


@dataclass(frozen=True)
class LabelingFunction:
    """Votes 1 if a match satisfies `personal`, else -1 if it satisfies `harmless`, else abstains."""

    personal: Test = never
    harmless: Test = never

    def vote(self, match: Column) -> Column:
        return when(self.personal(match), 1).when(self.harmless(match), -1).otherwise(0)


@dataclass(frozen=True)
class RuleBasedKind:
    """A PII kind whose matches are validated by `check`. Only text matching `hint` is searched."""

    name: str
    hint: str
    pattern: str
    check: Test = always


@dataclass(frozen=True)
class WeaklySupervisedKind:
    """A PII kind whose matches are candidates, voted on by three labeling functions."""

    name: str
    hint: str
    pattern: str
    regex: LabelingFunction
    gazetteer: LabelingFunction
    context: LabelingFunction

    def votes(self, match: Column) -> Column:
        return array(
            *(
                labeler.vote(match)
                for labeler in (self.regex, self.gazetteer, self.context)
            )
        )


# The possessive quantifiers and lookbehinds do not change what matches. They prevent stack
# overflows and quadratic rescanning on long runs of digits or letters.
_DIGIT = "[0-9]"
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
RULE_BASED_KINDS = (
    RuleBasedKind(
        "email",
        "@",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    RuleBasedKind(
        "ip",
        _DIGIT,
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        matches_pattern(rf"(?>{_OCTET}\.){{3}}{_OCTET}"),
    ),
    RuleBasedKind("card", _DIGIT, r"[0-9](?:[\x20-]?[0-9])++", is_card_number),
    RuleBasedKind(
        "phone", _DIGIT, r"\+[0-9][\x20().0-9-]+[0-9]", has_digit_count(9, 15)
    ),
)

_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,24}+(?!\p{L})"
WEAKLY_SUPERVISED_KINDS = (
    WeaklySupervisedKind(
        "account",
        _DIGIT,
        r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        regex=LabelingFunction(is_card_number, always),
        # Issuer prefixes of the major card networks.
        gazetteer=LabelingFunction(
            matches_pattern("(?:2[2-7]|3[457]|4|5[1-5]|6[025]).*"), always
        ),
        context=LabelingFunction(
            preceded_by_cue("account card carte karte konto tarjeta visa"),
            preceded_by_cue(REFERENCE_CUES),
        ),
    ),
    WeaklySupervisedKind(
        "telephone",
        _DIGIT,
        r"(?<![0-9A-Za-z-])(?:\+[0-9]{1,3} ?)?(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])"
        r"[0-9]{3,4}[ .-][0-9]{4}(?!-?[0-9])",
        regex=LabelingFunction(matches_pattern(r"[+(].*|[0-9]{3}-[0-9]{3}-[0-9]{4}")),
        # Country codes vote positive; toll-free prefixes, used by businesses, vote negative.
        gazetteer=LabelingFunction(
            matches_pattern(r"\+(?:1|33|34|44|49|52|61)\D.*"),
            matches_pattern(r"\(?8(?:00|77|88).*"),
        ),
        context=LabelingFunction(
            preceded_by_cue(
                "call cell fax mobile phone tel telefon teléfono telephone téléphone"
            ),
            preceded_by_cue(REFERENCE_CUES),
        ),
    ),
    WeaklySupervisedKind(
        "identifier",
        _DIGIT,
        r"(?<![0-9A-Za-z-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9A-Za-z-])",
        regex=LabelingFunction(
            matches_pattern("[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}")
        ),
        # SSN area numbers 000, 666 and 900-999 are never assigned.
        gazetteer=LabelingFunction(
            matches_pattern("(?!000|666|9)[0-9]{3}[ -].*"),
            matches_pattern("(?:000|666|9).*"),
        ),
        context=LabelingFunction(
            preceded_by_cue("insurance passport security ssn taxpayer"),
            preceded_by_cue(REFERENCE_CUES),
        ),
    ),
    WeaklySupervisedKind(
        "address",
        _DIGIT,
        rf"(?<![0-9A-Za-z.,-])[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}",
        regex=LabelingFunction(
            matches_pattern(r"[0-9]{1,3}(?: \S+){2,3}"),
            matches_pattern("(?:19|20)[0-9]{2} .*"),
        ),
        gazetteer=LabelingFunction(contains_any_word(STREET_TYPES), always),
        context=LabelingFunction(
            preceded_by_cue("address deliver home live lives resides"),
            preceded_by_cue(REFERENCE_CUES),
        ),
    ),
    WeaklySupervisedKind(
        "mailbox",
        "dot[]) ]",
        r"(?<![\w.-])[\w.-]{1,64}+(?: at | ?[(\[]at[])] ?)[\w-]{1,63}+"
        r"(?:(?: dot | ?[(\[]dot[])] ?)[\w-]{1,63}+){1,4}",
        regex=LabelingFunction(
            matches_pattern(r".*\b(?:com|de|edu|es|fr|net|org|uk)"), always
        ),
        gazetteer=LabelingFunction(
            contains_any_word(f"{MAIL_PROVIDERS} {PERSON_NAMES}")
        ),
        context=LabelingFunction(preceded_by_cue("contact email mail reach write")),
    ),
    WeaklySupervisedKind(
        "person",
        r"\p{Lu}",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,24}}+(?<!\b(?:Dear|Frau|Herr|Madame|Monsieur|Señora?))"
        rf"(?: \p{{Lu}}\.)?(?: {_NAME_PATTERN}){{1,2}}",
        regex=LabelingFunction(
            matches_with_context(
                rf": \S+ [B-HJ-NP-TV-XZ]\. .*|(?:{INTRODUCTION_PATTERN}) : .*"
            )
        ),
        gazetteer=LabelingFunction(
            contains_any_word(PERSON_NAMES), contains_any_word(COMMON_WORDS)
        ),
        context=LabelingFunction(
            preceded_by_cue(NAME_CUES, 2), preceded_by_cue("at the under", 1)
        ),
    ),
)
