"""Row keys for joining per-row results back to their rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Without a format, times are written to the millisecond only.
TO_THE_MICROSECOND = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
                      "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def row_key(*cols: str | Column) -> Column:
    """A 16-byte MD5 of the given columns' JSON: unique for distinct rows in practice.

    128 bits keep the chance of any collision negligible even at hundreds of
    billions of rows, where a 64-bit hash would already collide.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.unhex(F.md5(F.to_json(F.struct(*parts), TO_THE_MICROSECOND)))
