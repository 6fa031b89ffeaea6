"""Status-code derived flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def success_from_status(status: str | Column = "status_code", below: int = 400) -> Column:
    """A request succeeded when its status is below ``below`` (400): 4xx and
    5xx, and odd codes such as 599 or 999, are failures.  Null stays null."""
    x = F.col(status) if isinstance(status, str) else status
    return x < F.lit(below)


def client_error(status: str | Column = "status_code") -> Column:
    """Status in 400..499 (null counts as no)."""
    x = F.col(status) if isinstance(status, str) else status
    return F.coalesce(x.between(400, 499), F.lit(False))


def server_error(status: str | Column = "status_code") -> Column:
    """Status in 500..599 (null counts as no)."""
    x = F.col(status) if isinstance(status, str) else status
    return F.coalesce(x.between(500, 599), F.lit(False))
