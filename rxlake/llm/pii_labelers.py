"""Weak supervision signals for candidate spans: labeler votes and non-voting features (traits).

A vote is +1 for PII, -1 for non-PII, or 0 to abstain. The input columns are ``kind``, the span's
``value``, and the context ``before`` and ``after`` it.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxlake.llm.pii_kinds import KINDS, PiiKind

LABELER_FAMILIES = {
    "regex": ("well_formed", "placeholder"),
    "gazetteer": ("listed", "harmless"),
    "context": ("cue", "counter_cue", "embedded"),
}
LABELERS = tuple(name for family in LABELER_FAMILIES.values() for name in family)
TRAITS = ("long", "assigned", "quoted", "opens_sentence")

# Keywords indicating that the following number or code is a non-personal identifier.
_COUNTER_CUES = (
    r"(?i)\b(?:version|release|build|commit|revision|sha\w*|md5|checksum|hash|uuid|isbn|doi|order"
    r"|invoice|serial|model|part|sku|ref|tracking)\b[^\n]{0,10}\z"
)


def dispatch_by_kind(rule: Callable[[PiiKind], Column]) -> Column:
    """Evaluate ``rule`` with the ``PiiKind`` named in each row's ``kind`` column."""
    return F.coalesce(
        *[F.when(F.col("kind") == kind.name, rule(kind)) for kind in KINDS]
    )


def labeler_votes() -> Column:
    """Return an array of votes in ``LABELERS`` order."""
    value = F.col("value")
    before = F.col("before")
    after = F.col("after")
    votes = {
        "well_formed": 2 * dispatch_by_kind(lambda kind: kind.valid(value)).cast("int")
        - 1,
        "placeholder": _vote_against(value.rlike(r"(\w)\1{5}|^(\p{L}++) \2(?!\p{L})")),
        "listed": _vote_for(dispatch_by_kind(lambda kind: value.rlike(kind.listed))),
        "harmless": _vote_against(
            dispatch_by_kind(lambda kind: value.rlike(kind.harmless))
        ),
        "cue": _vote_for(dispatch_by_kind(lambda kind: before.rlike(kind.cues))),
        "counter_cue": _vote_against(before.rlike(_COUNTER_CUES)),
        "embedded": _vote_against(
            before.rlike(r"(?:[\p{L}/@#]|\w\.)\z") | after.rlike(r"^(?:[\p{L}/@]|\.\w)")
        ),
    }
    return F.array(*[F.zeroifnull(votes[name]) for name in LABELERS])


def span_traits() -> Column:
    """Return an array of binary features in ``TRAITS`` order."""
    before = F.col("before")
    features = {
        "long": F.length("value") >= 16,
        "assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "quoted": before.rlike(r"""["']\z""") & F.col("after").rlike("""^["']"""),
        "opens_sentence": before.rlike(r"(?:^|\n|[.!?] )\z"),
    }
    return F.array(*[features[name].cast("int") for name in TRAITS])


def _vote_for(condition: Column) -> Column:
    return condition.cast("int")


def _vote_against(condition: Column) -> Column:
    return -condition.cast("int")
