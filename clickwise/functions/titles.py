"""Title match keys: NFKD-decompose, keep letters and digits, lower-case each character.

ASCII titles are keyed by a JVM expression.  Only titles with other characters go to a
vectorised pandas UDF, because Spark has no Unicode normalisation and its ``lower``
applies the final-sigma rule, which a per-character lower-case does not.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Workers may not have this package on their path; ship the UDF body by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def title_key_py(text: str | None) -> str | None:
    """The match key of one title, in plain Python."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch.lower() for ch in decomposed if unicodedata.category(ch)[0] in "LN")


@F.pandas_udf(StringType())
def _title_key_udf(titles: pd.Series) -> pd.Series:
    return titles.map(title_key_py, na_action="ignore")


def title_key(c: Column) -> Column:
    """Match key column for a title column."""
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    ascii_key = F.lower(F.regexp_replace(c, "[^A-Za-z0-9]", ""))
    # The UDF is evaluated for every row, so ASCII rows hand it a null.
    return F.when(ascii_only, ascii_key).otherwise(_title_key_udf(F.when(~ascii_only, c)))
