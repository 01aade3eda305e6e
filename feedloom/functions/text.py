"""Text expressions: column names, key lists, actions, identifiers and statuses."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bronze_name(header: str) -> str:
    """Bronze column name of a landed header: lower case, runs of other characters as one ``_``.

    A trailing ``_`` is dropped and a leading digit gets a ``_`` in front, so
    ``FEE $ (K)`` becomes ``fee_k`` and ``1ST CLOSE DATE`` ``_1st_close_date``.
    """
    name = re.sub(r"[^a-z0-9]+", "_", header.lower())
    name = re.sub(r"_$", "", name)
    if name[:1].isdigit():
        name = "_" + name
    return name


def bronze_column_name(header: Column | str) -> Column:
    """Column form of :func:`bronze_name`."""
    name = F.regexp_replace(F.lower(_col(header)), "[^a-z0-9]+", "_")
    name = F.regexp_replace(name, "_$", "")
    return F.regexp_replace(name, "^([0-9])", "_$1")


def split_key_list(text: Column | str) -> Column:
    """A comma-separated key list as an array: names trimmed, order and case kept, empties dropped."""
    parts = F.transform(F.split(_col(text), ","), lambda p: F.regexp_replace(p, r"^\s+|\s+$", ""))
    return F.filter(parts, lambda p: p != "")


def split_key_list_py(text: str | None) -> list[str]:
    if text is None:
        return []
    return [p.strip() for p in text.split(",") if p.strip()]


def key_rule_name(key_column: Column | str) -> Column:
    """Name of the not-null rule of a key column: lower case, spaces as ``_``, ``_not_null`` appended."""
    return F.concat(F.replace(F.lower(_col(key_column)), F.lit(" "), F.lit("_")), F.lit("_not_null"))


def is_delete_action(action: Column | str) -> Column:
    """A change row is a delete when its action upper-cased is exactly ``DELETED``; null is an upsert."""
    return F.coalesce(F.upper(_col(action)) == "DELETED", F.lit(False))


def numeric_key(text: Column | str) -> Column:
    """Identifier text compared as a whole number: ``'007'`` and ``' 7 '`` are 7; junk is null."""
    return _col(text).cast("string").try_cast("bigint")


# Statuses the extraction job emits, and the ones only its documentation lists.
EMITTED_STATUSES = [
    "SUCCESS",
    "SKIPPED",
    "SKIPPED_403",
    "FAILED_RETRIES_EXHAUSTED",
    "FAILED_TIMEOUT",
    "FAILED_EXCEPTION",
]
DOCUMENTED_STATUSES = ["RUNNING", "FAILED", "RETRYING"]


def status_class(status: Column | str) -> Column:
    """``emitted``, ``documented`` or ``unknown``; case and white space matter."""
    s = _col(status)
    emitted = s.isin(*EMITTED_STATUSES) | ((F.length(s) == 10) & s.rlike("^FAILED_[0-9]{3}"))
    return (
        F.when(emitted, F.lit("emitted"))
        .when(s.isin(*DOCUMENTED_STATUSES), F.lit("documented"))
        .otherwise(F.lit("unknown"))
    )


def is_failure_status(status: Column | str) -> Column:
    """Failed or skipped: the status starts with ``FAILED`` or ``SKIPPED`` (case-sensitive)."""
    s = _col(status)
    return s.startswith("FAILED") | s.startswith("SKIPPED")
