"""String expressions for normalizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_as_null(column: str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(F.col(column), F.lit(""))


def normalize_name(column: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it."""
    # Spark has no built-in for Unicode normalization.
    normalize_nfc = F.pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    return F.lower(normalize_nfc(F.trim(column)))
