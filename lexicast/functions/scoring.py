"""Interpolated trigram score as column arithmetic.

    k(N) = (ln(N+1) + 1) / (ln(N+1) + 2)
    p    = k3*N3/C2 + (1-k3)*k2*N2/C1 + (1-k3)*(1-k2)*N1/C0

N1, N2, N3 count w3, "w2 w3" and the trigram; C0 is the number of kept
tokens, C1 and C2 count w2 and "w1 w2".  The arithmetic runs in double in the
written left-to-right order and is cast to float once, so stored scores are
bit-identical to a straightforward double implementation.  Division uses
``try_divide``: a zero divisor gives NULL instead of failing under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def interpolation_weight(count: Column) -> Column:
    """(ln(n+1)+1)/(ln(n+1)+2) in double; 0.5 exactly when n is 0."""
    lg = F.log(count.cast("double") + F.lit(1.0))
    return (lg + F.lit(1.0)) / (lg + F.lit(2.0))


def _d(c: Column) -> Column:
    return c.cast("double")


def trigram_score(n1: Column, n2: Column, n3: Column, c0: Column, c1: Column, c2: Column) -> Column:
    """Interpolated score in double; NULL when a divisor is 0."""
    k2 = interpolation_weight(n2)
    k3 = interpolation_weight(n3)
    one = F.lit(1.0)
    term3 = F.try_divide(k3 * _d(n3), _d(c2))
    term2 = F.try_divide((one - k3) * k2 * _d(n2), _d(c1))
    term1 = F.try_divide((one - k3) * (one - k2) * _d(n1), _d(c0))
    return term3 + term2 + term1


def stored_score(n1: Column, n2: Column, n3: Column, c0: Column, c1: Column, c2: Column) -> Column:
    """The score as it is stored: double arithmetic, cast to float last."""
    return trigram_score(n1, n2, n3, c0, c1, c2).cast("float")
