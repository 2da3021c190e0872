"""Keys read from object-store paths laid out as ``name=value`` folders.

Raw history is stored as ``.../nm_retail=<tenant>/vl_year=<y>/vl_month=<m>/part-...``.
These expressions recover the tenant and period of each row from the path of the file
that held it, with typed results: a path without a period segment gives NULL, never
an error and never a substring match (month ``1`` is not ``10``; ``acme`` is not
``acme2``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_value(path: str | Column, name: str) -> Column:
    """Text of the ``<name>=`` folder segment of a path, NULL when absent."""
    pattern = rf"(^|/){name}=([^/]*)(/|$)"
    return F.nullif(F.regexp_extract(_col(path), pattern, 2), F.lit(""))


def segment_int(path: str | Column, name: str) -> Column:
    """Integer value of a ``<name>=<digits>`` segment; ``07`` and ``7`` both give 7."""
    pattern = rf"(^|/){name}=([0-9]+)(/|$)"
    return F.nullif(F.regexp_extract(_col(path), pattern, 2), F.lit("")).try_cast("int")


def path_tenant(path: str | Column) -> Column:
    """Tenant named by the ``nm_retail=`` segment, with ``%20`` read as a space."""
    return F.replace(segment_value(path, "nm_retail"), F.lit("%20"), F.lit(" "))


def path_year(path: str | Column) -> Column:
    return segment_int(path, "vl_year")


def path_month(path: str | Column) -> Column:
    return segment_int(path, "vl_month")


def file_name(path: str | Column) -> Column:
    """Last segment of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def parent_dir(path: str | Column) -> Column:
    """The path up to and including its last ``/``."""
    return F.regexp_extract(_col(path), r"^(.*/)", 1)


def period_filter(year: int | None = None, month: int | None = None,
                  year_col: str = "vl_year", month_col: str = "vl_month") -> Column:
    """Typed period selection: each given value must equal the row's integer.

    A month alone selects that month in every year.  Rows without a period pass only
    when neither year nor month is given.
    """
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col(year_col) == F.lit(int(year)))
    if month is not None:
        cond = cond & (F.col(month_col) == F.lit(int(month)))
    return cond


def require_tenant(tenant: str | None) -> str:
    """Tenant parameters are mandatory and never empty: an empty one would match all."""
    if tenant is None or str(tenant) == "":
        raise ValueError("a tenant is required and may not be empty")
    return str(tenant)
