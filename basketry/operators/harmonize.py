"""One coding for tables that come in yearly releases.

Releases write the same code in different ways: with a stray space around it, or without the
leading zeros that others have. As basket labels those would be different items.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

NUMBER = "^[0-9]+$"


def code_widths(table: DataFrame, columns: Sequence[str], *, origin: str = "release_year") -> dict[str, dict[int, int]]:
    """Per column, the width that a release's number codes must get to look like those of the newest release.

    Only where all number codes of the newest release have one width, and all of the other release are
    shorter. A release that uses both ``1`` and ``01`` means two codes, and keeps them.
    """
    def lengths(column: str) -> list[Column]:
        code = F.trim(F.col(column))
        length = F.when(code.rlike(NUMBER), F.length(code))
        return [F.min(length).alias(f"{column}.least"), F.max(length).alias(f"{column}.most")]

    rows = table.groupBy(origin).agg(*[c for column in columns for c in lengths(column)]).orderBy(F.desc(origin)).collect()
    found = {}
    for column in columns:
        spans = [(r[origin], r[f"{column}.least"], r[f"{column}.most"]) for r in rows if r[f"{column}.most"] is not None]
        if spans and spans[0][1] == spans[0][2]:
            found[column] = {release: spans[0][1] for release, _, most in spans[1:] if most < spans[0][1]}
    return {column: widths for column, widths in found.items() if widths}


def align_releases(table: DataFrame, *, origin: str = "release_year") -> DataFrame:
    """``table`` with every text cell coded as in the newest release.

    Outer spaces go, an empty cell becomes NULL like one of a column that a release lacks, and number codes get
    the newest release's leading zeros (see :func:`code_widths`). Rows and other columns stay as they are.
    """
    columns = [f.name for f in table.schema if isinstance(f.dataType, StringType)]
    widths = code_widths(table, columns, origin=origin)

    def aligned(column: str) -> Column:
        code = F.trim(F.col(column))
        for release, width in widths.get(column, {}).items():
            code = F.when((F.col(origin) == release) & code.rlike(NUMBER), F.lpad(code, width, "0")).otherwise(code)
        return F.nullif(code, F.lit("")).alias(column)

    return table.select(*[aligned(c) if c in columns else F.col(c) for c in table.columns])
