"""Job parameters: ``k=v`` lists, bound ``:name`` markers and ``$name`` text splicing.

Bound markers (``:tenant``) are the safe way to pass values into SQL: the value is a
literal, whatever quotes, spaces or non-ASCII letters it holds.  ``$name`` splicing
is kept for trusted values that must become SQL text, such as table names; it
replaces each known name in one pass, longest name first, never touches other ``$``
text (``'$.k'`` stays), and never rescans inserted text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

_IDENT_TAIL = r"(?![A-Za-z0-9_])"


def parse_parameters(text: str | None) -> dict[str, str]:
    """``k=v,k2=v2`` into a dict; each pair splits at its first ``=``; blanks skipped."""
    out: dict[str, str] = {}
    for pair in (text or "").split(","):
        if not pair.strip():
            continue
        key, sep, value = pair.partition("=")
        if not sep:
            raise ValueError(f"parameter {pair!r} has no '='")
        out[key.strip()] = value
    return out


def parse_path_lists(text: str | None) -> dict[str, list[str]]:
    """``view=p1|p2,view2=p3`` into {view: [paths]}; ``>`` stands for ``=`` inside paths.

    Paths of partition folders contain ``=``, so lists passed on a command line write
    them as ``>`` (``nm_retail>acme``).
    """
    out: dict[str, list[str]] = {}
    for item in (text or "").split(","):
        if not item.strip():
            continue
        view, sep, paths = item.partition("=")
        if not sep:
            raise ValueError(f"path list {item!r} has no '='")
        out[view.strip()] = [p.replace(">", "=") for p in paths.split("|") if p]
    return out


def format_parameters(params: Mapping[str, object]) -> str:
    """The ``k=v,k2=v2`` text of a parameter dict, in its order."""
    return ",".join(f"{k}={v}" for k, v in params.items())


def splice(text: str, params: Mapping[str, object] | None = None,
           bindings: Mapping[str, object] | None = None) -> str:
    """Replaces ``$$name`` from ``bindings`` and ``$name`` from ``params`` in one pass."""
    table: dict[str, str] = {}
    for k, v in (params or {}).items():
        table["$" + k] = str(v)
    for k, v in (bindings or {}).items():
        if v is not None:
            table["$$" + k] = str(v)
    if not table:
        return text
    names = sorted(table, key=len, reverse=True)
    pattern = re.compile("(" + "|".join(re.escape(n) for n in names) + ")" + _IDENT_TAIL)
    return pattern.sub(lambda m: table[m.group(1)], text)


_MARKER = re.compile(r":([A-Za-z_][A-Za-z0-9_]*)")


def bound_args(text: str, params: Mapping[str, object] | None) -> dict[str, object]:
    """The parameters that ``text`` names as ``:name`` markers, for ``spark.sql(args=)``."""
    if not params:
        return {}
    used = set(_MARKER.findall(text))
    return {k: v for k, v in params.items() if k in used}


_TOKEN = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`[^`]*`|::|:([A-Za-z_][A-Za-z0-9_]*)""", re.DOTALL)


def sql_literal(value: object) -> str:
    """A value as a SQL literal; text is quoted, so no value can become SQL."""
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def bind_literals(text: str, params: Mapping[str, object] | None) -> str:
    """An expression with its ``:name`` markers, outside quotes, as literals of ``params``."""
    known = params or {}
    return _TOKEN.sub(lambda m: sql_literal(known[m.group(1)]) if m.group(1) in known else m.group(0), text)
