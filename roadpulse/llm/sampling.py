"""Which rows models are fitted on."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int = 5) -> Column:
    """A fixed part of all documents (one in ``parts``) that no model learns from."""
    return F.crc32(doc_id.cast("string")) % parts == 0
