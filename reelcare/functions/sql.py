"""Helpers for embedding identifiers and string literals in SQL expressions."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats spaces and dots literally."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
