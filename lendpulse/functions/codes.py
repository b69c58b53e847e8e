"""Business-code predicates.

Raw extracts carry codes in other case or with trailing blanks, so codes
are compared upper-cased with trailing blanks removed (leading blanks are
significant). All helpers return JVM column expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan status codes that mark a void loan (never counted as originated).
VOID_LOAN_STATUSES = ("V", "W", "G", "K")
# Application status codes that mean accepted.
ACCEPTED_STATUSES = ("A", "P")
# Denial codes that count as a bid (0 accepted; 115 and 127 bid).
BID_DENIAL_CODES = (0, 115, 127)
# Denial code of applications that were never scored.
NOT_SCORED_DENIAL = 100


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Canonical code text: upper case, trailing blanks removed."""
    return F.upper(F.rtrim(col(c)))


def code_in(c: str | Column, values: Iterable[str]) -> Column:
    return code(c).isin(*[v.upper() for v in values])


def is_accepted_status(status: str | Column = "status") -> Column:
    return code_in(status, ACCEPTED_STATUSES)


def is_valid_loan(loan_status: str | Column = "loan_status") -> Column:
    """Loan present and not void. NULL status is not valid."""
    return col(loan_status).isNotNull() & ~code_in(loan_status, VOID_LOAN_STATUSES)


def has_step(steps: str | Column, letter: str) -> Column:
    """Steps string holds ``letter`` (case ignored). NULL for NULL steps."""
    return F.contains(F.upper(col(steps)), F.lit(letter.upper()))


def is_new_customer(steps: str | Column = "steps") -> Column:
    """Neither a renewal (R) nor another return (O); NULL steps are false."""
    return F.coalesce(~has_step(steps, "R") & ~has_step(steps, "O"), F.lit(False))


def is_returning_customer(steps: str | Column = "steps") -> Column:
    return F.coalesce(has_step(steps, "R") | has_step(steps, "O"), F.lit(False))


def accepted_segment(steps: str | Column = "steps") -> Column:
    """Segment used for accepted counts: R wins over O."""
    r, o = has_step(steps, "R"), has_step(steps, "O")
    return F.when(r, "RTG").when(o, "RTO").when(r.isNotNull(), "NEW")


def originated_segment(steps: str | Column = "steps") -> Column:
    """Segment used for originated counts: steps with both R and O are in none."""
    r, o = has_step(steps, "R"), has_step(steps, "O")
    return (
        F.when(r & o, F.lit(None).cast("string"))
        .when(r, "RTG")
        .when(o, "RTO")
        .when(r.isNotNull(), "NEW")
    )


def default_segment(steps: str | Column = "steps") -> Column:
    """Segment used for default rates: NEW or RETURN."""
    r, o = has_step(steps, "R"), has_step(steps, "O")
    return F.when(r | o, "RETURN").when(r.isNotNull(), "NEW")


def flag(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))
